"""Data quality checks on delivered sales lines, run before or alongside a load.

``linha`` holds a line's arrival sequence number and ``arquivo`` its source file. The data may be
heavily skewed by file, product or sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    lit,
    struct,
)

from orderloom.functions.money import sum_columns
from orderloom.operators.compare import reconcile
from orderloom.operators.dedup import filter_new_keys, earliest_per_key
from orderloom.operators.ordered import (
    count_before,
    first_before,
    last_before,
    with_running_aggregates,
)
from orderloom.operators.rules import split_rule_names
from orderloom.operators.skew import lookup_join
from orderloom.runtime import create_literal_df, union_all
from orderloom.sales.rules import LINE_RULES, with_broken_rules
from orderloom.sources.parquet import materialize
from orderloom.sources.tables import SALES

DUPLICATE_SALE = "venda_repetida"


def validate_files(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Count total and invalid lines per file. A file is accepted only if every line is valid."""
    return (
        with_broken_rules(lines_df, products_df)
        .groupBy("arquivo")
        .agg(
            count("*").alias("linhas"), count_if(col("regras") != "").alias("invalidas")
        )
        .withColumn("aceito", col("invalidas") == 0)
    )


def filter_accepted_lines(
    lines_df: DataFrame, rejected_files_df: DataFrame
) -> DataFrame:
    """Filter out lines that belong to rejected files."""
    return lookup_join(
        lines_df,
        rejected_files_df.select("arquivo"),
        ["arquivo"],
        "left_anti",
        ["linha"],
    )


def get_new_sales(accepted_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the earliest accepted line for each sale that is not yet stored."""
    return filter_new_keys(
        earliest_per_key(accepted_df, "venda_id", "linha"), stored_df, "venda_id"
    )


def build_delivery_report(
    lines_df: DataFrame, stored_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Dry-run a load, reporting each file's acceptance status and inserted and skipped counts."""
    validation_df = materialize(validate_files(lines_df, products_df), "file-verdicts")
    keys_df = lines_df.select("linha", "arquivo", "venda_id")
    accepted_df = filter_accepted_lines(keys_df, validation_df.filter("NOT aceito"))
    already_stored_df = lookup_join(
        accepted_df,
        stored_df.select("venda_id"),
        ["venda_id"],
        "left_semi",
        ["linha"],
        lines_df,
    )
    counts_df = union_all(
        [
            validation_df,
            get_new_sales(accepted_df, stored_df).selectExpr(
                "arquivo", "1L AS inseridas"
            ),
            already_stored_df.selectExpr("arquivo", "1L AS ja_armazenadas"),
        ]
    )
    return (
        counts_df.groupBy("arquivo")
        .agg(
            *sum_columns("linhas", "invalidas"),
            bool_and("aceito").alias("aceito"),
            *sum_columns("inseridas", "ja_armazenadas"),
        )
        .withColumn(
            "repetidas", expr("if(aceito, linhas - inseridas - ja_armazenadas, 0)")
        )
    )


def audit_constraints(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Report violation count, file count and first failing line per constraint, even if it passes."""
    violations_df = with_broken_rules(lines_df, products_df).select(
        "linha", "arquivo", explode_outer(split_rule_names("regras")).alias("restricao")
    )
    keyed_df = lines_df.filter("venda_id IS NOT NULL")
    # Join on the unique sequence number rather than the sale ID to avoid skew from hot keys.
    first_lines_df = keyed_df.groupBy("venda_id").agg(F.min("linha").alias("linha"))
    duplicates_df = keyed_df.join(first_lines_df, "linha", "left_anti").select(
        "linha", "arquivo", lit(DUPLICATE_SALE).alias("restricao")
    )
    constraint_rows = [{"restricao": name} for name in (*LINE_RULES, DUPLICATE_SALE)]
    constraints_df = create_literal_df(
        lines_df.sparkSession, "restricao string", constraint_rows
    )
    return (
        union_all(
            [
                violations_df.filter("restricao IS NOT NULL"),
                duplicates_df,
                constraints_df,
            ]
        )
        .groupBy("restricao")
        .agg(
            count("linha").alias("violacoes"),
            count_distinct("arquivo").alias("arquivos"),
            F.min("linha").alias("primeira_linha"),
        )
    )


def find_orphan_lines(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return lines whose product ID is missing from the catalog, ignoring null product IDs."""
    keyed_df = lines_df.filter("produto_id IS NOT NULL")
    product_ids_df = products_df.select("produto_id")
    orphans_df = lookup_join(
        keyed_df, product_ids_df, ["produto_id"], "left_anti", ["linha"]
    )
    return orphans_df.select("linha", "arquivo", "venda_id", "produto_id")


def find_duplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Return each sale's lines after the first, with an occurrence number and exact-match flag."""
    content = struct(*SALES.columns[1:]).alias("content")
    ranked_df = with_running_aggregates(
        lines_df.select("linha", "venda_id", content),
        "linha",
        ["venda_id"],
        earlier=count_before(),
        original=first_before("struct(linha, content)"),
    )
    return ranked_df.filter("earlier > 0").selectExpr(
        "linha",
        "venda_id",
        "earlier + 1 AS ocorrencia",
        "original.linha AS primeira_linha",
        "content = original.content AS identica",
    )


def check_arrival_order(lines_df: DataFrame) -> DataFrame:
    """Count, per file, the sale IDs that are less than or equal to the previously delivered ID."""
    ids_df = lines_df.select("arquivo", "linha", "venda_id")
    return (
        with_running_aggregates(
            ids_df, "linha", ["arquivo"], previous=last_before("venda_id")
        )
        .groupBy("arquivo")
        .agg(
            expr("count(venda_id) AS linhas"),
            expr("count_if(venda_id < previous) AS fora_de_ordem"),
            expr("count_if(venda_id = previous) AS iguais"),
            expr("min(linha) FILTER (WHERE venda_id <= previous) AS primeira_falha"),
        )
        .withColumn("crescente", col("primeira_falha").isNull())
    )


def reconcile_with_stored(lines_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Reconcile stored sales with each sale's earliest delivered line, using exact comparison."""
    delivered_df = earliest_per_key(
        lines_df.filter("venda_id IS NOT NULL"), "venda_id", "linha"
    )
    findings_df = reconcile(
        stored_df,
        delivered_df.select(SALES.columns),
        "venda_id",
        "so_armazenada",
        "so_recebida",
    )
    return findings_df.toDF("achado", "vendas", "primeiro_id")
