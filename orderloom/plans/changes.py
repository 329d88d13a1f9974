"""CDC pipeline: append batches to the source, load new events and export a report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from orderloom.changelog.export import export_report
from orderloom.changelog.feeding import EventSource
from orderloom.changelog.history import Run
from orderloom.changelog.loading import Loader, LoadOptions
from orderloom.sources.files import Location

logger = logging.getLogger(__name__)


class ChangePipeline:
    """Manages a source, destination and exports in one directory, preserving existing data."""

    def __init__(self, root: Location) -> None:
        self.source = EventSource(root / "origem")
        self.loader = Loader(root / "destino")
        self.exports = root / "relatorios"

    def run(
        self,
        opening_log: DataFrame | None = None,
        batches: DataFrame | None = None,
        options: LoadOptions = LoadOptions(),
    ) -> Run:
        """Initialize a new source from ``opening_log``, append ``batches``, then load and export.

        The load commits before the export starts, so an export failure is only logged.
        Call ``export`` to retry it.
        """
        if opening_log is not None:
            self.source.initialize(opening_log)
        if batches is not None:
            self.source.feed(batches)
        run = self.loader.load(self.source.events(), options)
        try:
            self.export()
        except Exception:
            logger.exception("run %s is committed, but its export failed", run.run_id)
        return run

    def export(self) -> Location:
        """Export the destination's latest committed snapshot to its own directory."""
        return export_report(self.loader.picture(), self.exports)
