"""Governed publishing pipeline: action dispatch and monthly backfills."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json

from orderloom.errors import AccessDenied, InvalidArgument, QualityError, OrderloomError
from orderloom.functions.money import AMOUNTS, REVENUE
from orderloom.governance import access
from orderloom.governance.keys import Keys
from orderloom.governance.versions import DatasetMetadata, OrderSelection
from orderloom.governance.workspace import INITIALIZE, Workspace
from orderloom.period import Period
from orderloom.sources.files import Location

logger = logging.getLogger(__name__)

_BACKFILL_SCHEMA = (
    "mes string, linhas_origem bigint, invalidas bigint, versao string, "
    f"linhas_publicadas bigint, {REVENUE} bigint"
)
_METRICS_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("pedidos_concluidos", *AMOUNTS)
)
_FINDINGS_SCHEMA = "motivo string, linhas_origem bigint, linhas_publicadas bigint"


class PublishingPipeline:
    """Runs actions on the workspace under ``root``, using the configured keys by default."""

    def __init__(
        self,
        root: Location,
        keys: Keys | None = None,
        dataset: DatasetMetadata = DatasetMetadata(),
    ) -> None:
        self._root = root
        self.workspace = Workspace(
            root, keys or Keys.from_settings(root.spark), dataset
        )
        self._actions = {
            INITIALIZE: lambda _role, **kwargs: self.workspace.initialize(**kwargs),
            access.PUBLISH: self.workspace.publish,
            access.APPLY_BATCHES: self.workspace.apply_batches,
            access.LIST: self.workspace.list_versions,
            access.QUERY: self.workspace.consult,
            access.VERIFY: self.workspace.verify,
            access.COMPARE: self.workspace.compare,
            access.RESTORE: self.workspace.restore,
            access.AUDIT: self.workspace.export_audit,
            access.CATALOG: self.workspace.describe,
        }

    def call(self, role: str, action: str, **kwargs: Any) -> Any:
        """Dispatch a named action, forwarding ``kwargs`` to the matching workspace method."""
        if action not in self._actions:
            raise InvalidArgument(f"the actions are {', '.join(self._actions)}")
        return self._actions[action](role, **kwargs)

    def try_call(self, role: str, action: str, **kwargs: Any) -> str:
        """Like ``call``, but return a status: ``sucesso``, ``negado`` or ``falha``."""
        try:
            self.call(role, action, **kwargs)
        except OrderloomError as error:
            logger.warning("%s was refused: %s", action, error)
            return access.DENIED if isinstance(error, AccessDenied) else access.FAILED
        return access.SUCCEEDED

    def backfill(
        self, role: str, months: Sequence[str], orders_df: DataFrame | None = None
    ) -> DataFrame:
        """Publish each ``YYYY-MM`` month in sequence, then write and return a summary report.

        A month with an invalid order is rejected without consuming a version; later months proceed.
        """
        periods = {month: Period.month(month) for month in months}
        results = [
            {"mes": m, **self._try_month(role, periods[m], orders_df)} for m in periods
        ]
        report_path = (self._root / "relatorios").unique_child(
            "meses"
        ) / "relatorio.json"
        report_path.write_json(results)
        return report_path.scan_json(_BACKFILL_SCHEMA)

    def audit_trail(self) -> DataFrame:
        """Return every audited call with the version it used and the metrics it returned."""
        return self._calls(f"versao string, {_METRICS_SCHEMA}")

    def checks(self) -> DataFrame:
        """Return every version verification with its failure reason or row counts."""
        return (
            self._calls(_FINDINGS_SCHEMA)
            .filter(col("acao") == access.VERIFY)
            .drop("acao")
        )

    def _calls(self, details_schema: str) -> DataFrame:
        payload_schema = f"perfil string, acao string, status string, detalhes struct<{details_schema}>"
        audit_df = self.workspace.audit_records().withColumn(
            "made", from_json("payload", payload_schema)
        )
        return audit_df.select(
            "seq", "made.perfil", "made.acao", "made.status", "made.detalhes.*"
        )

    def _try_month(
        self, role: str, month: Period, orders_df: DataFrame | None
    ) -> dict[str, Any]:
        try:
            metadata = self.workspace.publish(
                role, OrderSelection(month), orders_df
            ).facts
        except QualityError as error:
            logger.warning("the month from %s was refused: %s", month.start, error)
            counts = error.details
            return {"linhas_origem": counts["linhas"], "invalidas": counts["invalidas"]}
        summary = {
            name: metadata[name]
            for name in ("linhas_origem", "versao", "linhas_publicadas")
        }
        return {**summary, "invalidas": 0, REVENUE: metadata["indicadores"][REVENUE]}
