"""Write a workspace's versions to an archive table, where they can be verified.

Versions are archived as text: rows as CSV, the encrypted source copy as Base64, and metadata
documents unchanged. The rows and source copy are split into part files of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    nullif,
    replace,
    spark_partition_id,
)

from orderloom.functions.crypto import SecretKey
from orderloom.functions.money import REVENUE, sum_columns
from orderloom.governance import archive
from orderloom.governance.archive import (
    SOURCE_COPY_FILE,
    DATA_FILE,
    EXPECTED_FILES,
    VERSION_KEY,
)
from orderloom.governance.privacy import PUBLISHED, find_leaks
from orderloom.governance.versions import SOURCE_COPY, Version, sign_manifest
from orderloom.runtime import create_literal_df, union_all
from orderloom.sources.commits import Store, StoredTable
from orderloom.sources.csv import to_csv_line
from orderloom.sources.files import Location, to_canonical_json
from orderloom.sources.manifests import FILES, MANIFEST
from orderloom.sources.parquet import materialize, read_table
from orderloom.sources.tables import ARCHIVED_FILES

ROWS_PER_PART = 10_000

_STORED_FILES = StoredTable(ARCHIVED_FILES.name, ARCHIVED_FILES.types)
_DOCUMENTS = [
    name for name in EXPECTED_FILES if name not in (DATA_FILE, SOURCE_COPY_FILE)
]

# Report columns, grouped by source.
_METRIC_COLUMNS = ["pedidos_concluidos", REVENUE]
_CATALOG_COLUMNS = ["chave", "colunas_publicadas", "limite_alerta"]
_LEAK_COLUMNS = ["identificadores", "contatos"]
_CHANGE_COLUMNS = ["adicionados", "removidos", "alterados", "alerta_volume"]


class VersionArchive:
    """An archive of versions from any number of workspaces, stored under ``root``."""

    def __init__(self, root: Location, key: SecretKey) -> None:
        self._store = Store(root)
        self._key = key

    def files(self) -> DataFrame:
        """Return one row per archived file."""
        return self._store.snapshot().read(_STORED_FILES)

    def add(
        self, workspace_id: int, version: Version, rows_per_part: int = ROWS_PER_PART
    ) -> bool:
        """Archive a verified version with a new signed manifest. Return False if it exists."""
        snapshot = self._store.snapshot()
        spark = version.folder.spark
        key_columns = {"pasta_id": lit(workspace_id), "versao": lit(version.name)}
        is_same_version = (col("pasta_id") == workspace_id) & (
            col("versao") == version.name
        )
        if not snapshot.read(_STORED_FILES).filter(is_same_version).isEmpty():
            return False
        with self._store.transaction(snapshot) as transaction:
            files_df = _serialize_version(version, rows_per_part).withColumns(
                key_columns
            )
            stored_df = transaction.append(_STORED_FILES, files_df).rows
            summary = archive.aggregate_version_files(stored_df, self._key).first()
            content = {
                name: value for name, value in version.facts.items() if name != FILES
            } | {
                archive.DIGESTS_FIELD: dict(zip(EXPECTED_FILES, summary.digests)),
                archive.PARTS_FIELD: {
                    "total": summary.parts,
                    "soma": summary.parts_sum,
                },
            }
            manifest_df = _create_documents_df(
                spark, {MANIFEST: to_canonical_json(sign_manifest(content, self._key))}
            )
            transaction.append(_STORED_FILES, manifest_df.withColumns(key_columns))
        return True

    def report(self) -> DataFrame:
        """Report each version's status, metrics, catalog, leaks and changes from the archive alone."""
        files_df = self.files()
        has_single_intact_version = (
            count_if(archive.is_intact()).over(Window.partitionBy("pasta_id")) == 1
        )
        flagged_df = archive.verify_versions(files_df, self._key).withColumn(
            "is_alone", has_single_intact_version
        )
        verification_df = materialize(flagged_df, "archive-verdicts")
        # Comparisons already produce metrics, so only unpaired versions need a separate parse.
        unpaired_df = verification_df.filter("is_alone")
        results_df = union_all(
            [
                verification_df.select(*VERSION_KEY, "situacao"),
                _build_version_comparisons(files_df, verification_df),
                archive.compute_version_indicators(
                    archive.parse_published_orders(files_df, unpaired_df), unpaired_df
                ),
                archive.build_catalog(files_df.filter(col("nome").isin(_DOCUMENTS))),
                find_leaks(files_df, "conteudo"),
            ]
        )
        return results_df.groupBy(VERSION_KEY).agg(
            *[
                F.max(column).alias(column)
                for column in ("situacao", *_METRIC_COLUMNS, *_CATALOG_COLUMNS)
            ],
            *sum_columns(*_LEAK_COLUMNS),
            *[F.max(column).alias(column) for column in _CHANGE_COLUMNS],
        )


def _build_version_comparisons(
    files_df: DataFrame, verification_df: DataFrame
) -> DataFrame:
    """Return metrics for both versions in each comparison, plus the changes for the newer one.

    IDs are unique within a published version, so each side's orders appear once after alignment.
    """
    metric_aggs = [
        agg.alias(f"{name}_{side}")
        for side in ("antes", "depois")
        for name, agg in zip(_METRIC_COLUMNS, [count(side), F.sum(f"{side}.{REVENUE}")])
    ]
    changes_df = archive.compare_consecutive_versions(
        files_df, verification_df, *metric_aggs
    )
    return changes_df.withColumn("versao", explode(array("de", "para"))).selectExpr(
        *VERSION_KEY,
        *[
            f"if(versao = para, {name}_depois, {name}_antes) AS {name}"
            for name in _METRIC_COLUMNS
        ],
        *[f"if(versao = para, {name}, NULL) AS {name}" for name in _CHANGE_COLUMNS],
    )


def _serialize_version(version: Version, rows_per_part: int) -> DataFrame:
    version_dir = version.folder
    header = f"{','.join(PUBLISHED.columns)}\n"
    csv_line = to_csv_line(PUBLISHED.columns)
    base64_line = concat(replace(base64("bloco"), lit("\r\n")), lit("\n"))
    return union_all(
        [
            _split_into_parts(
                version.rows(), csv_line, DATA_FILE, rows_per_part, header
            ),
            _split_into_parts(
                read_table(version_dir, SOURCE_COPY), base64_line, SOURCE_COPY_FILE, 1
            ),
            _create_documents_df(
                version_dir.spark,
                {name: (version_dir / name).read_bytes() for name in _DOCUMENTS},
            ),
        ]
    )


def _split_into_parts(
    df: DataFrame, line: Column, file_name: str, max_lines: int, header: str = ""
) -> DataFrame:
    """Split each partition of a stored table into files of at most ``max_lines`` data lines.

    Part numbers are interleaved across partitions, which keeps them unique without a shuffle.
    The first file has no numeric suffix and is emitted even if it is empty.
    """
    lines_df = df.select(line.cast("binary").alias("line"))
    num_partitions = lines_df.rdd.getNumPartitions()

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b["line"].slice(start, max_lines)
            for b in batches
            for start in range(0, len(b), max_lines)
        )
        chunk_index = None
        for chunk_index, chunk in enumerate(chunks):
            list_array = pa.ListArray.from_arrays([0, len(chunk)], chunk)
            text = pc.binary_join(list_array, pa.scalar(b"", chunk.type))
            yield pa.record_batch({"turn": [chunk_index], "text": text})
        if chunk_index is None:
            yield pa.record_batch({"turn": [0], "text": [b""]})

    chunks_df = lines_df.coalesce(num_partitions).mapInArrow(
        chunk_partition, "turn bigint, text binary"
    )
    parts_df = chunks_df.withColumn(
        "part", col("turn") * num_partitions + spark_partition_id()
    )
    return parts_df.filter("part = 0 OR length(text) > 0").select(
        concat_ws(".", lit(file_name), nullif("part", lit(0))).alias("nome"),
        concat(lit(header), col("text").cast("string")).alias("conteudo"),
    )


def _create_documents_df(spark: SparkSession, contents: dict[str, bytes]) -> DataFrame:
    rows = [
        {"nome": name, "conteudo": content.decode()}
        for name, content in contents.items()
    ]
    return create_literal_df(spark, "nome string, conteudo string", rows)
