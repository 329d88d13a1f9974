"""Export a consistent snapshot of the destination for consumers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.changelog.destination import DestinationSnapshot
from orderloom.changelog.facts import FACTS, SUMMARY, SUMMARY_KEY
from orderloom.functions.money import AMOUNT_TYPES
from orderloom.runtime import run_concurrently
from orderloom.sources import manifests
from orderloom.sources.csv import write_csv
from orderloom.sources.files import Location, fresh_folder
from orderloom.sources.tables import Table

INDICATORS = Table(
    "indicadores.json",
    {
        "pedidos_no_destino": "bigint",
        "pedidos_concluidos": "bigint",
        **AMOUNT_TYPES,
        "ultimo_evento": "bigint",
    },
)


def export_report(destination: DestinationSnapshot, export_root: Location) -> Location:
    """Write facts, summary, indicators and a manifest to a new folder, and return the folder.

    The destination is not modified. A failed export removes its own folder and is safe to retry.
    """
    with fresh_folder(
        export_root, f"relatorio-{destination.snapshot.number:06d}"
    ) as folder:
        run_concurrently(
            export_root.spark,
            lambda: write_csv(destination.facts_in_order(), folder / FACTS.name),
            lambda: write_csv(
                destination.summary().orderBy(SUMMARY_KEY), folder / SUMMARY.name
            ),
        )
        indicators = destination.totals | {"ultimo_evento": destination.checkpoint}
        (folder / INDICATORS.name).write_json(
            {name: indicators[name] for name in INDICATORS.columns}
        )
        manifests.write_manifest(
            folder, manifests.describe(folder, checkpoint=destination.checkpoint)
        )
    return folder


def read_exported_indicators(export_folder: Location) -> DataFrame:
    """Read the indicators in an export folder as a single-row DataFrame."""
    return (export_folder / INDICATORS.name).scan_json(INDICATORS.ddl)
