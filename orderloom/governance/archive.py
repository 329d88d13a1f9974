"""Verify and read published versions from a multi-workspace archive table with one row per file.

All versions are processed in one job; a corrupt version is flagged instead of failing the job.
Files are hashed map-side, so verification does not shuffle their contents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    map_keys,
    sha2,
    sort_array,
    substring,
    try_parse_json,
    try_variant_get,
    when,
)

from orderloom.functions.crypto import SecretKey
from orderloom.functions.documents import (
    length_at,
    number_at,
    extract_sorted_json,
    text_at,
    extract_variant,
)
from orderloom.governance.comparison import count_changes, with_volume_alert
from orderloom.governance.privacy import PUBLISHED
from orderloom.governance.versions import (
    ALERT_FIELD,
    CATALOG_FILE,
    POLICY_FILE,
    QUERY_FILE,
    SCHEMA_FILE,
    indicators,
)
from orderloom.operators.compare import align_by_key, hex_sums
from orderloom.operators.ordered import last_before, with_running_aggregates_by_slice
from orderloom.runtime import (
    union_all,
    repartition_small_input,
    with_columns_evaluated_once,
)
from orderloom.sources.csv import explode_csv_records
from orderloom.sources.files import Location
from orderloom.sources.manifests import INTACT, MANIFEST
from orderloom.sources.parquet import materialize, write_table
from orderloom.sources.tables import Table

VERSION_KEY = ["pasta_id", "versao"]

# Files that must be listed in an archived version's manifest.
DATA_FILE = "dados.csv"
SOURCE_COPY_FILE = "origem.csv.enc"
EXPECTED_FILES = (
    DATA_FILE,
    SOURCE_COPY_FILE,
    SCHEMA_FILE,
    CATALOG_FILE,
    POLICY_FILE,
    QUERY_FILE,
)
DIGESTS_FIELD = "arquivos_sha256"

# The data and source copy may have additional part files, such as ``dados.csv.1``. The manifest
# stores their count and HMAC checksum. Without this field, parts count as extra and are never read.
PARTS_FIELD = "partes"

ARCHIVED_ROWS = Table(DATA_FILE, {**PUBLISHED.types, "data_venda": "string"})


def verify_versions(files_df: DataFrame, key: SecretKey) -> DataFrame:
    """Return each version's status (``situacao``) and its missing, modified and extra file counts.

    The counts are null unless the manifest is valid. ``criada_utc`` and ``limite_alerta`` come from
    the manifest and the policy, and are null unless the version is intact. ``em_partes`` indicates
    whether the manifest covers additional part files. Modified parts together count as one file.
    """
    documents = {"manifest": MANIFEST, "policy": POLICY_FILE}
    summary_df = aggregate_version_files(files_df, key, *documents.values())
    signed_text = extract_sorted_json(col("texts")[0], "conteudo")
    versions_df = _with_documents(summary_df, documents, signed_text=signed_text)
    expected_digests = try_variant_get(
        "manifest", f"$.conteudo.{DIGESTS_FIELD}", "map<string, string>"
    )
    expected_parts = number_at("manifest", f"$.conteudo.{PARTS_FIELD}.total", "bigint")
    parsed_df = with_columns_evaluated_once(
        versions_df, {"listed": expected_digests, "stated_parts": expected_parts}
    )
    validated_df = with_columns_evaluated_once(
        parsed_df, {"manifest_fault": _manifest_error(key)}
    )
    mismatch_counts = {
        name: when(isnull("manifest_fault"), count)
        for name, count in _file_mismatch_counts().items()
    }
    status = coalesce(
        "manifest_fault",
        when(col("ausentes") > 0, "arquivo_ausente"),
        when(col("alterados") > 0, "arquivo_alterado"),
        lit(INTACT),
    )
    verification_df = validated_df.withColumns(mismatch_counts).withColumn(
        "situacao", status
    )
    return verification_df.select(
        *VERSION_KEY,
        "situacao",
        *mismatch_counts,
        when(is_intact(), text_at("manifest", "$.conteudo.criada_utc")).alias(
            "criada_utc"
        ),
        when(is_intact(), number_at("policy", f"$.{ALERT_FIELD}")).alias(
            "limite_alerta"
        ),
        isnotnull("stated_parts").alias("em_partes"),
    )


def aggregate_version_files(
    files_df: DataFrame, key: SecretKey, *document_names: str
) -> DataFrame:
    """Aggregate files into one row per version with the checksums and counts a manifest covers.

    ``digests`` holds the hashes of ``EXPECTED_FILES``. ``parts`` and ``parts_sum`` are the count and
    checksum of additional part files, and ``unnamed`` counts those plus any other unlisted files.
    ``texts`` holds the contents of ``document_names``.
    """
    is_part = _is_part_of(DATA_FILE) | _is_part_of(SOURCE_COPY_FILE)
    text = when(col("nome").isin(*document_names), col("conteudo"))
    mac = when(is_part, key.hmac(concat("nome", lit("\n"), "conteudo")))
    digest = when(~is_part, sha2("conteudo", 256))
    hashed_df = with_columns_evaluated_once(
        files_df, {"text": text, "digest": digest, "mac": mac}
    )
    return hashed_df.groupBy(VERSION_KEY).agg(
        _collect_file_values(EXPECTED_FILES, "digest").alias("digests"),
        F.count("mac").alias("parts"),
        hex_sums(col("mac")).alias("parts_sum"),
        count_if(~col("nome").isin(MANIFEST, *EXPECTED_FILES)).alias("unnamed"),
        _collect_file_values(document_names, "text").alias("texts"),
    )


def is_intact() -> Column:
    """Check whether a version passed verification."""
    return col("situacao") == INTACT


def build_catalog(files_df: DataFrame) -> DataFrame:
    """Extract catalog metadata for every version, intact or not. Unreadable fields are null."""
    documents = {"catalog": CATALOG_FILE, "schema": SCHEMA_FILE, "policy": POLICY_FILE}
    text = when(col("nome").isin(*documents.values()), col("conteudo"))
    file_texts_df = files_df.withColumn("text", text)
    version_texts_df = file_texts_df.groupBy(VERSION_KEY).agg(
        _collect_file_values(documents.values(), "text").alias("texts")
    )
    versions_df = _with_documents(version_texts_df, documents)
    catalog_fields = ("dataset", "dono_do_dado", "classificacao_publicacao")
    return versions_df.select(
        *VERSION_KEY,
        *[text_at("catalog", f"$.{field}").alias(field) for field in catalog_fields],
        text_at("schema", "$.versao").alias("versao_esquema"),
        text_at("schema", "$.chave").alias("chave"),
        length_at("schema", "$.colunas_publicadas").alias("colunas_publicadas"),
        number_at("policy", f"$.{ALERT_FIELD}").alias("limite_alerta"),
    )


def parse_published_orders(
    files_df: DataFrame, verification_df: DataFrame
) -> DataFrame:
    """Parse the orders of every intact version into typed rows with their workspace and version."""
    return _parse_orders(
        files_df, verification_df.filter(is_intact()).select(*VERSION_KEY, "em_partes")
    )


def compute_version_indicators(
    orders_df: DataFrame, verification_df: DataFrame
) -> DataFrame:
    """Compute the order count and total amounts per intact version, with zeros for empty ones."""
    intact_df = verification_df.filter(is_intact()).select(VERSION_KEY)
    return union_all([orders_df, intact_df]).groupBy(VERSION_KEY).agg(*indicators())


def export_versions(
    files_df: DataFrame, verification_df: DataFrame, output_dir: Location
) -> DataFrame:
    """Export the rows and metrics of all intact versions, and return the metrics.

    Each version's rows are stored together, with workspace and version columns. Partitioning the
    output by version would create millions of small files.
    """
    orders_df = write_table(
        parse_published_orders(files_df, verification_df),
        output_dir / "dados_publicados",
    ).rows
    metrics_df = compute_version_indicators(orders_df, verification_df)
    metrics_df.write.json((output_dir / "indicadores").path)
    return (output_dir / "indicadores").scan_json(metrics_df.schema.toDDL())


def compare_consecutive_versions(
    files_df: DataFrame, verification_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compare each intact version with the previous intact one, using the newer version's policy.

    ``extra_aggs`` are additional aliased counts or sums over the aligned ``antes``/``depois`` rows.
    """
    intact_df = verification_df.filter(is_intact()).selectExpr(
        "pasta_id",
        "versao AS para",
        "limite_alerta",
        "struct(versao, em_partes) AS later",
    )
    # Each three-character name prefix covers 100 version numbers.
    lagged_df = with_running_aggregates_by_slice(
        intact_df,
        "para",
        substring("para", 1, 3),
        ["pasta_id"],
        earlier=last_before("later"),
    )
    version_pairs_df = materialize(
        lagged_df.filter("earlier IS NOT NULL"), "archive-neighbours"
    )
    pair_metadata_df = version_pairs_df.selectExpr(
        "pasta_id", "para", "earlier.versao AS de", "limite_alerta"
    )

    def parse_side_orders(side: str) -> DataFrame:
        return _parse_orders(
            files_df, version_pairs_df.select("pasta_id", "para", f"{side}.*")
        ).drop("versao")

    join_keys = ["pasta_id", "para"]
    aligned_df = align_by_key(
        parse_side_orders("earlier"),
        parse_side_orders("later"),
        [*join_keys, "pedido_id"],
    )
    counts_df = count_changes(aligned_df, join_keys, *extra_aggs)
    # Join version names after aggregating: a string aggregate would make Spark sort all row pairs.
    changes_df = pair_metadata_df.join(counts_df, join_keys, "left").fillna(
        0, counts_df.drop(*join_keys).columns
    )
    alerts_df = with_volume_alert(changes_df, col("limite_alerta"))
    return alerts_df.drop("limite_alerta", "linhas_de", "linhas_para")


def _is_part_of(file_name: str) -> Column:
    return col("nome").rlike(rf"\A{re.escape(file_name)}\.[0-9]+\z")


def _collect_file_values(file_names: Iterable[str], column: str) -> Column:
    """Aggregate ``column`` into an array with one value per file, in ``file_names`` order."""
    return array(
        *[expr(f"max({column}) FILTER (WHERE nome = '{name}')") for name in file_names]
    )


def _with_documents(
    versions_df: DataFrame, documents: Mapping[str, str], **derived_columns: Column
) -> DataFrame:
    """Add each entry of ``texts`` as a raw ``<alias>_text`` and a parsed ``<alias>`` column.

    Each version has one small document of each type. These and ``derived_columns`` are evaluated
    in a single round trip to the Python worker.
    """
    texts = {alias: col("texts")[index] for index, alias in enumerate(documents)}
    canonical_df = versions_df.withColumns(
        {f"{alias}_text": text for alias, text in texts.items()}
        | {alias: extract_sorted_json(text) for alias, text in texts.items()}
        | derived_columns
    )
    json_objects = {
        alias: when(col(alias).startswith("{"), col(alias)) for alias in documents
    }
    return canonical_df.withColumns(
        {alias: try_parse_json(text) for alias, text in json_objects.items()}
    )


def _manifest_error(key: SecretKey) -> Column:
    content = extract_variant("manifest", "$.conteudo")
    signature_path = "$.hmac_sha256"
    signature = key.hmac(col("signed_text"))
    signature_matches = coalesce(
        signature == text_at("manifest", signature_path), lit(False)
    )
    version_matches = text_at("manifest", "$.conteudo.versao").eqNullSafe(col("versao"))
    file_list_matches = sort_array(map_keys("listed")).eqNullSafe(
        lit(sorted(EXPECTED_FILES))
    )
    return (
        when(isnull("manifest_text"), "sem_manifesto")
        .when(
            content.isNull() | extract_variant("manifest", signature_path).isNull(),
            "manifesto_ilegivel",
        )
        .when(~signature_matches, "hmac_invalido")
        .when(~(version_matches & file_list_matches), "contrato_invalido")
    )


def _file_mismatch_counts() -> dict[str, Column]:
    actual_digests = {
        name: f"digests[{index}]" for index, name in enumerate(EXPECTED_FILES)
    }
    missing_flags = [f"int({digest} IS NULL)" for digest in actual_digests.values()]
    modified_flags = [
        f"int({d} IS NOT NULL AND NOT {d} <=> listed['{n}'])"
        for n, d in actual_digests.items()
    ]
    missing_parts = expr("int(greatest(stated_parts - parts, 0))")
    checksum_mismatch = ~text_at(
        "manifest", f"$.conteudo.{PARTS_FIELD}.soma"
    ).eqNullSafe(col("parts_sum"))
    modified_parts = when(
        expr("parts >= stated_parts") & checksum_mismatch, 1
    ).otherwise(0)
    return {
        "ausentes": expr(" + ".join(missing_flags)) + missing_parts,
        "alterados": expr(" + ".join(modified_flags)) + modified_parts,
        "extras": expr("int(unnamed - if(stated_parts IS NULL, 0, parts))"),
    }


def _parse_orders(files_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    data_files_df = repartition_small_input(
        files_df.filter(col("nome").startswith(DATA_FILE)), *VERSION_KEY, "nome"
    )
    is_in_manifest = (col("nome") == DATA_FILE) | (
        col("em_partes") & _is_part_of(DATA_FILE)
    )
    listed_files_df = data_files_df.join(versions_df, VERSION_KEY).filter(
        is_in_manifest
    )
    records_df = explode_csv_records(listed_files_df, "conteudo", ARCHIVED_ROWS)
    return records_df.select(*versions_df.drop("em_partes").columns, "registro.*")
