"""Audit artifacts for load runs: extracted and transformed rows, manifests and integrity checks."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, when

from orderloom.changelog.facts import FACTS, get_current_orders
from orderloom.changelog.rules import with_rule_violations
from orderloom.operators.compare import digest_sum
from orderloom.sources import manifests
from orderloom.sources.commits import Store, Transaction
from orderloom.sources.files import Location
from orderloom.sources.parquet import WriteResult, write_table
from orderloom.sources.tables import EVENTS, Table

logger = logging.getLogger(__name__)

# Each run writes these two tables to its own folder under this directory.
RUN_FILES = "dados_das_execucoes"
EXTRACTED = Table("extraidos", EVENTS.types)
TRANSFORMED = Table("transformados", FACTS.types)

RUN_METRIC_TYPES = {
    "eventos_lidos": "bigint",
    "pedidos_transformados": "bigint",
    "impressao_extraidos": "string",
    "impressao_transformados": "string",
    "checkpoint_antes": "bigint",
    "checkpoint_depois": "bigint",
}

# The run's commit entry stores a copy of its manifest and the digest of the manifest file.
_MANIFEST_RECORDS = Table(
    "manifesto",
    {
        "run_id": "string",
        "pasta": "string",
        "manifesto_sha256": "string",
        manifests.FILES: "struct<total bigint, raiz_sha256 string>",
        **RUN_METRIC_TYPES,
    },
)


@dataclass(frozen=True)
class RunArtifacts:
    """A run's extracted events with their rule violations, and the latest valid event per order.

    Downstream steps read these copies, so events are validated only once and the run is auditable.
    """

    folder: Location
    extracted: WriteResult
    transformed: WriteResult

    @classmethod
    def write(cls, transaction: Transaction, events: DataFrame) -> RunArtifacts:
        """Write both tables to a new transaction folder, fingerprinting them during the write."""
        folder = transaction.new_folder(RUN_FILES)
        transaction.entry[RUN_FILES] = folder.name

        def write_artifact(table: Table, df: DataFrame, metric_sql: str) -> WriteResult:
            fingerprint = digest_sum(concat_ws(",", *table.columns)).alias(
                "fingerprint"
            )
            return write_table(
                df, folder / table.name, fingerprint, expr(metric_sql), compact=True
            )

        validated_events = with_rule_violations(events)
        extracted = write_artifact(
            EXTRACTED, validated_events, "count_if(regras != '') AS rejected"
        )
        orders = get_current_orders(extracted.rows.filter("regras = ''").drop("regras"))
        return cls(
            folder,
            extracted,
            write_artifact(TRANSFORMED, orders, "max(event_seq) AS newest"),
        )

    @property
    def rejected(self) -> int:
        """The number of invalid events."""
        return self.extracted.metrics["rejected"]

    def write_manifest(
        self, transaction: Transaction, run_id: str, checkpoint: int
    ) -> None:
        """Write the run's manifest. Failures are only logged, as they do not invalidate the load."""
        try:
            manifest = manifests.describe(
                self.folder,
                run_id=run_id,
                eventos_lidos=self.extracted.count,
                pedidos_transformados=self.transformed.count,
                impressao_extraidos=self.extracted.metrics["fingerprint"],
                impressao_transformados=self.transformed.metrics["fingerprint"],
                checkpoint_antes=checkpoint,
                checkpoint_depois=max(
                    checkpoint, self.transformed.metrics["newest"] or 0
                ),
            )
            digest = manifests.write_manifest(self.folder, manifest)
        except Exception:
            logger.exception("run %s gets no manifest", run_id)
        else:
            record = {**manifest, "pasta": self.folder.name, "manifesto_sha256": digest}
            transaction.entry[_MANIFEST_RECORDS.name] = {
                name: record[name] for name in _MANIFEST_RECORDS.columns
            }


def verify_runs(store: Store) -> DataFrame:
    """Return the metrics and current file integrity status (``situacao``) of each run with a manifest.

    All runs are verified in a single read-only job.
    """
    file_digests = manifests.compute_digests(store.root / RUN_FILES).selectExpr(
        "substring_index(arquivo, '/', 1) AS pasta",
        "substring(arquivo, instr(arquivo, '/') + 1) AS arquivo",
        "sha256",
    )
    is_manifest = col("arquivo") == manifests.MANIFEST
    data_digests = file_digests.filter(
        ~is_manifest & ~col("arquivo").startswith(manifests.DIGEST_TABLE)
    )
    is_missing = "sha256 IS NULL OR coalesce(total, 0) < arquivos.total"
    is_modified = "sha256 != manifesto_sha256 OR raiz_sha256 != arquivos.raiz_sha256"
    integrity_status = (
        when(expr(is_missing), "arquivo_ausente")
        .when(expr(is_modified), manifests.FILE_MISMATCH)
        .otherwise(manifests.INTACT)
    )
    return (
        store.entries(_MANIFEST_RECORDS)
        .join(manifests.aggregate_digests(data_digests, "pasta"), "pasta", "left")
        .join(file_digests.filter(is_manifest), "pasta", "left")
        .select(
            "run_id", "pasta", integrity_status.alias("situacao"), *RUN_METRIC_TYPES
        )
    )
