"""Parse and validate raw orders, quarantining invalid rows with all their rejection reasons.

Exact duplicates are deduplicated. If an ID has conflicting rows, all of them are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, struct, when

from orderloom.functions.dates import parse_iso_date
from orderloom.functions.numbers import is_missing_number, parse_count, parse_number
from orderloom.functions.text import normalize_text, is_full_match
from orderloom.operators.dedup import (
    count_distinct_versions,
    deduplicate_and_drop_conflicts,
)
from orderloom.operators.rules import SEPARATOR, Rules, failed_rules, split_rule_names
from orderloom.runtime import union_all, with_columns_evaluated_once
from orderloom.sources.tables import RAW_ORDERS, Table

LABEL = "atrasou"
CATEGORICAL_COLUMNS = ("canal", "regiao")

CLEAN_ORDERS = Table(
    "pedidos_limpos",
    {
        **RAW_ORDERS.types,
        "data_pedido": "date",
        "valor_pedido": "double",
        "quantidade": "bigint",
        "distancia_km": "double",
        LABEL: "int",
    },
)
QUARANTINE = Table("quarentena", {**RAW_ORDERS.types, "motivo": "string"})

_NUMERIC_COLUMNS = ("valor_pedido", "quantidade", "distancia_km", LABEL)
_NULL_COUNT_COLUMNS = (
    "valor_pedido",
    "quantidade",
    "distancia_km",
    *CATEGORICAL_COLUMNS,
)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Return valid orders with typed columns and normalized categories. Outliers are retained."""
    RAW_ORDERS.require_columns(raw.columns)
    validated_df = with_rejection_reasons(
        deduplicate_and_drop_conflicts(raw, "pedido_id"), conflicting=lit(False)
    )
    return with_typed_columns(validated_df.filter("motivo = ''")).select(
        CLEAN_ORDERS.columns
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Return distinct rejected rows with their raw values and all rejection reasons in ``motivo``."""
    return (
        _deduplicate_with_reasons(raw).filter("motivo != ''").select(QUARANTINE.columns)
    )


def validate_orders(raw: DataFrame) -> DataFrame:
    """Return clean and rejected rows in one pass, with typed columns plus raw values for rejects."""
    rejected_record = when(col("motivo") != "", struct(*QUARANTINE.columns))
    typed_df = with_typed_columns(
        _deduplicate_with_reasons(raw).withColumn("rejeitada", rejected_record)
    )
    return typed_df.select(*CLEAN_ORDERS.columns, "copias", "rejeitada")


def with_rejection_reasons(df: DataFrame, conflicting: Column) -> DataFrame:
    """Add ``motivo``: each row's rejection reasons, each followed by ``;``, or empty if it is valid.

    Parsed values are kept in underscore-prefixed columns for reuse by ``with_typed_columns``.
    """
    numeric_exprs = {f"_{column}": parse_number(column) for column in _NUMERIC_COLUMNS}
    parsed_df = with_columns_evaluated_once(
        df, {"_data_pedido": parse_iso_date("data_pedido"), **numeric_exprs}
    )
    validated_df = with_columns_evaluated_once(
        parsed_df, {"_names": failed_rules(_build_validation_rules(conflicting))}
    )
    return validated_df.withColumn(
        "motivo", expr(f"if(_names = '', '', _names || '{SEPARATOR}')")
    )


def with_typed_columns(validated_df: DataFrame) -> DataFrame:
    """Convert the output of ``with_rejection_reasons`` to typed values and normalized categories."""
    return validated_df.withColumns(
        {
            "data_pedido": col("_data_pedido"),
            "valor_pedido": col("_valor_pedido"),
            "quantidade": parse_count("quantidade", "_quantidade"),
            "distancia_km": col("_distancia_km"),
            LABEL: col(f"_{LABEL}").try_cast("int"),
            **{column: normalize_text(column) for column in CATEGORICAL_COLUMNS},
        }
    )


def quality_counts() -> list[Column]:
    """Return aggregates over ``validate_orders`` that count raw rows by outcome and remaining nulls."""
    return [
        expr("coalesce(sum(copias), 0) AS linhas_brutas"),
        expr("coalesce(sum(copias - 1), 0) AS duplicatas_exatas_removidas"),
        expr("count(rejeitada) AS registros_rejeitados"),
        expr("count_if(rejeitada IS NULL) AS linhas_validas"),
        *[
            expr(
                f"count_if(rejeitada IS NULL AND {column} IS NULL) AS ausentes_{column}"
            )
            for column in _NULL_COUNT_COLUMNS
        ],
    ]


def count_rejection_reasons(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined rows per rejection reason, and how many failed for that reason alone."""
    reasons_df = quarantine_df.select(split_rule_names("motivo").alias("reasons"))
    return (
        reasons_df.selectExpr(
            "explode(reasons) AS motivo", "size(reasons) = 1 AS alone"
        )
        .groupBy("motivo")
        .agg(count("*").alias("linhas"), count_if("alone").alias("unico_motivo"))
    )


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return duplicate IDs with their exact duplicate count and a flag for conflicting rows."""
    versions_df = raw.filter("pedido_id IS NOT NULL").groupBy(raw.columns).count()
    return (
        versions_df.groupBy("pedido_id")
        .agg(F.sum("count").alias("linhas"), count("*").alias("versoes"))
        .filter("linhas > 1")
        .selectExpr(
            "*", "linhas - versoes AS copias_exatas", "versoes > 1 AS conflitante"
        )
    )


def profile_category_spellings(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each channel or region spelling with its category and historical and new row counts."""
    spellings_df = union_all(
        df.withColumn("is_new", lit(is_new)).unpivot(
            "is_new", CATEGORICAL_COLUMNS, "coluna", "grafia"
        )
        for df, is_new in ((history_df, False), (new_df, True))
    )
    non_null_df = spellings_df.filter("grafia IS NOT NULL")
    counts_df = non_null_df.groupBy("coluna", "grafia").agg(
        expr("count_if(NOT is_new) AS linhas_historico"),
        expr("count_if(is_new) AS linhas_novos"),
    )
    category = normalize_text("grafia").alias("categoria")
    return counts_df.select(
        "coluna", "grafia", category, "linhas_historico", "linhas_novos"
    )


def _deduplicate_with_reasons(raw: DataFrame) -> DataFrame:
    RAW_ORDERS.require_columns(raw.columns)
    return with_rejection_reasons(
        count_distinct_versions(raw, "pedido_id"), conflicting=col("versoes") > 1
    )


def _build_validation_rules(conflicting: Column) -> Rules:
    rules: dict[str, Column | str] = {
        "id_conflitante": conflicting,
        "id_invalido": isnull("pedido_id") | ~is_full_match("pedido_id", "PED[0-9]+"),
        "data_invalida": "_data_pedido IS NULL",
    }
    for column in _NUMERIC_COLUMNS:
        rules[f"{column}_nao_numerico"] = isnull(f"_{column}") & ~is_missing_number(
            column
        )
        rules[f"{column}_nao_finito"] = f"abs(_{column}) = double('infinity')"
    return rules | {
        "quantidade_invalida": parse_count("quantidade", "_quantidade").isNull(),
        "valor_invalido": "_valor_pedido <= 0",
        "distancia_invalida": "_distancia_km < 0",
        "alvo_invalido": f"_{LABEL} IS NULL OR (_{LABEL} != 0 AND _{LABEL} != 1)",
    }
