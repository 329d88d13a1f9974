"""A store of published versions in which every call is authorized and audited.

Each call is committed atomically with its audit record. A version therefore becomes active in the
same commit that records its publication, and a failed call persists only its failure record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderloom.errors import AccessDenied, IntegrityError, InvalidArgument
from orderloom.functions.money import REVENUE
from orderloom.governance import access, audit, source
from orderloom.governance.comparison import VersionComparison
from orderloom.governance.keys import Keys
from orderloom.governance.privacy import PUBLISHED
from orderloom.governance.versions import (
    NAME_PATTERN,
    DatasetMetadata,
    OrderSelection,
    Version,
    indicators,
)
from orderloom.runtime import run_concurrently
from orderloom.sources.commits import Snapshot, Store, Transaction
from orderloom.sources.csv import write_csv
from orderloom.sources.files import Location
from orderloom.sources.parquet import read_table
from orderloom.sources.tables import AUDIT_RECORDS, ORDERS, Table

# The role and action recorded for initialization, the only call that needs no permission.
BOOTSTRAP = "bootstrap"
INITIALIZE = "inicializar"

VERSIONS = Table(
    "versoes",
    {"versao": "string", "criada_utc": "string", "linhas": "bigint", REVENUE: "bigint"},
)

_EXPORTS = "exportacoes"


@dataclass(frozen=True)
class QueryResult:
    """A queried version, its indicators, and the export folder holding its rows and indicators."""

    version: Version
    indicators: dict[str, int]
    folder: Location


class Workspace:
    """Manages versions, the active version pointer, the audit chain and optional source in ``root``.

    Every action takes the caller's role first. A ``version`` of None selects the active version.
    """

    def __init__(
        self, root: Location, keys: Keys, dataset: DatasetMetadata = DatasetMetadata()
    ) -> None:
        self._store = Store(root)
        self._spark = root.spark
        self._keys = keys
        self._dataset = dataset
        # Batches are upserted by order ID, so once the source IDs are unique they stay unique.
        self._source_has_unique_ids = False

    def initialize(self, orders: DataFrame | None = None) -> None:
        """Start the audit chain and store ``orders`` as the source. Existing data is not modified."""
        snapshot = self._store.snapshot()
        if snapshot.number:
            self._require_intact_chain(snapshot)
            return
        with self._audited(
            snapshot, BOOTSTRAP, INITIALIZE, access.SUCCEEDED, {}
        ) as transaction:
            if orders is not None:
                source.load_initial_orders(transaction, orders)
            transaction.state.update(ativa=None, publicacoes={})

    def publish(
        self,
        role: str,
        selection: OrderSelection = OrderSelection(),
        orders: DataFrame | None = None,
    ) -> Version:
        """Publish the next version from ``orders`` or the stored source, and activate it."""
        with self._call(role, access.PUBLISH) as (transaction, details):
            publications = transaction.state["publicacoes"]
            name = _validate_version_name(f"v{len(publications) + 1:04d}")
            uses_stored_source = orders is None
            orders = _source(transaction.base) if uses_stored_source else orders
            has_unique_ids = uses_stored_source and self._source_has_unique_ids
            folder = transaction.new_folder(VERSIONS.name, name)
            manifest_fields = {"versao": name, "perfil_criador": role}
            version = Version.write(
                folder,
                orders,
                selection,
                self._dataset,
                self._keys,
                has_unique_ids,
                **manifest_fields,
            )
            if uses_stored_source and not selection.period:
                self._source_has_unique_ids = True
            transaction.entry[VERSIONS.name] = {
                "versao": name,
                "criada_utc": version.facts["criada_utc"],
                "linhas": version.facts["linhas_publicadas"],
                REVENUE: version.facts["indicadores"][REVENUE],
            }
            publication = {
                "pasta": folder.name,
                "manifesto_sha256": version.manifest_digest,
            }
            transaction.state.update(
                ativa=name, publicacoes={**publications, name: publication}
            )
            details.update(versao=name, ativa=name)
        return version

    def apply_batches(self, role: str, batches: DataFrame) -> int:
        """Upsert named batches into the source. Published versions are not affected."""
        with self._call(role, access.APPLY_BATCHES) as (transaction, details):
            details["atualizacoes"] = source.apply_batches(transaction, batches)
        return details["atualizacoes"]

    def verify(self, role: str, version: str | None = None) -> Version:
        """Verify a version, including its decrypted source copy, against its signed manifest."""
        with self._call(role, access.VERIFY) as (transaction, details):
            verified = self._open(transaction.base, version)
            verified.require_source(self._keys)
            row_counts = {
                name: verified.facts[name]
                for name in ("linhas_origem", "linhas_publicadas")
            }
            details.update(row_counts, versao=verified.name, integridade="OK")
        return verified

    def consult(self, role: str, version: str | None = None) -> QueryResult:
        """Verify a version, then export its rows as CSV and its indicators as JSON."""
        with self._call(role, access.QUERY) as (transaction, details):
            verified = self._open(transaction.base, version)
            folder = transaction.new_folder(_EXPORTS, f"consulta-{verified.name}")
            totals, _ = run_concurrently(
                self._spark,
                lambda: verified.rows().agg(*indicators()).first().asDict(),
                lambda: write_csv(verified.rows(), folder / "dados_publicados"),
            )
            (folder / "indicadores.json").write_json(totals)
            details.update(totals, versao=verified.name)
        return QueryResult(verified, totals, folder)

    def compare(
        self, role: str, from_version: str, to_version: str
    ) -> VersionComparison:
        """Verify two versions and compare their stored rows."""
        with self._call(role, access.COMPARE) as (transaction, details):
            before, after = run_concurrently(
                self._spark,
                lambda: self._open(
                    transaction.base, _validate_version_name(from_version)
                ),
                lambda: self._open(
                    transaction.base, _validate_version_name(to_version)
                ),
            )
            details.update(de=from_version, para=to_version)
        return VersionComparison(before.rows(), after.rows(), after.alert_percent())

    def restore(self, role: str, version: str) -> Version:
        """Verify and activate a version without deleting data or modifying the source."""
        with self._call(role, access.RESTORE) as (transaction, details):
            verified = self._open(transaction.base, _validate_version_name(version))
            transaction.state["ativa"] = details["ativa"] = verified.name
        return verified

    def list_versions(self, role: str) -> DataFrame:
        """List every version with its creation time, row count, revenue and active flag."""
        with self._call(role, access.LIST) as (transaction, _):
            is_active = col("versao").eqNullSafe(lit(transaction.state["ativa"]))
            return self._store.entries(VERSIONS).withColumn("ativa", is_active)

    def export_audit(self, role: str) -> Location:
        """Export the audit chain as it was before this call, and return the folder."""
        with self._call(role, access.AUDIT) as (transaction, _):
            folder = transaction.new_folder(_EXPORTS, "auditoria")
            audit.export_chain(self.audit_records(), self._keys.signing, folder)
        return folder

    def describe(self, role: str) -> dict[str, dict[str, Any]]:
        """Return the schema, catalog and policy that will apply to the next published version."""
        with self._call(role, access.CATALOG):
            return self._dataset.documents()

    def audit_records(self) -> DataFrame:
        """Read the stored audit chain. Intended for operators of the workspace folder."""
        return self._store.entries(AUDIT_RECORDS)

    def overview(self) -> DataFrame:
        """Return a one-row summary for operators: the active version, its metrics and store counts."""
        snapshot = self._store.snapshot()
        active_version = snapshot.state["ativa"]
        publications = snapshot.state["publicacoes"]
        folder, _ = self._locate(snapshot, _validate_version_name(active_version))
        metrics_df = read_table(folder, PUBLISHED).agg(*indicators())
        return metrics_df.select(
            lit(active_version).alias("ativa"),
            lit(len(publications)).alias("versoes"),
            snapshot.row_count(source.STORED_ORDERS).alias("pedidos_origem"),
            col("pedidos_concluidos").alias("linhas"),
            REVENUE,
        )

    @contextmanager
    def _call(
        self, role: str, action: str
    ) -> Iterator[tuple[Transaction, dict[str, Any]]]:
        """Verify the audit chain, authorize the role, run the block and record the outcome.

        The block populates the audit record's details, which must never contain keys or identities.
        """
        snapshot = self._store.snapshot()
        if not snapshot.number:
            raise InvalidArgument("the workspace is not initialized")
        self._require_intact_chain(snapshot)
        if not access.is_allowed(role, action):
            self._record_alone(access.sanitize_role(role), action, access.DENIED, {})
            raise AccessDenied(f"{access.sanitize_role(role)} may not perform {action}")
        details: dict[str, Any] = {}
        try:
            with self._audited(
                snapshot, role, action, access.SUCCEEDED, details
            ) as transaction:
                yield transaction, details
        except Exception as error:
            reason = (
                error.details.get("motivo")
                if isinstance(error, IntegrityError)
                else None
            )
            details = {"tipo": type(error).__name__, "motivo": reason}
            self._record_alone(role, action, access.FAILED, details)
            raise

    def _require_intact_chain(self, snapshot: Snapshot) -> None:
        head = audit.get_chain_heads(self.audit_records(), self._keys.signing).first()
        if not head.intacta or head.seq < snapshot.number:
            raise IntegrityError(
                "the audit chain fails verification, so no call is served"
            )

    def _record_alone(
        self, role: str, action: str, status: str, details: dict[str, Any]
    ) -> None:
        with self._audited(self._store.snapshot(), role, action, status, details):
            pass

    def _audited(
        self,
        snapshot: Snapshot,
        role: str,
        action: str,
        status: str,
        details: dict[str, Any],
    ) -> AbstractContextManager[Transaction]:
        """Return a transaction whose commit includes the call's signed audit record."""

        def add_audit_record(transaction: Transaction) -> None:
            event = {
                "perfil": role,
                "acao": action,
                "status": status,
                "detalhes": details,
            }
            previous_record = transaction.base.entry.get(AUDIT_RECORDS.name)
            record = audit.build_next_record(previous_record, event, self._keys.signing)
            transaction.entry[AUDIT_RECORDS.name] = record

        return self._store.transaction(snapshot, finish=add_audit_record)

    def _open(self, snapshot: Snapshot, version: str | None) -> Version:
        name = _validate_version_name(
            snapshot.state["ativa"] if version is None else version
        )
        folder, manifest_digest = self._locate(snapshot, name)
        return Version.open(folder, name, manifest_digest, self._keys)

    def _locate(self, snapshot: Snapshot, name: str) -> tuple[Location, str]:
        if name not in snapshot.state["publicacoes"]:
            raise InvalidArgument(f"there is no version {name}")
        publication = snapshot.state["publicacoes"][name]
        return (
            snapshot.root / VERSIONS.name / publication["pasta"],
            publication["manifesto_sha256"],
        )


def _source(snapshot: Snapshot) -> DataFrame:
    if source.STORED_ORDERS.name not in snapshot.parts:
        raise InvalidArgument(
            "the workspace stores no source, so the orders must be given"
        )
    return snapshot.read(source.STORED_ORDERS).select(ORDERS.columns)


def _validate_version_name(version: str | None) -> str:
    if version is None or not re.fullmatch(NAME_PATTERN, version):
        raise InvalidArgument("a version is needed, named from v0001 to v9999")
    return version
