"""Sales pipeline: load delivered sales, extract a period and analyze the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.period import Period
from orderloom.sales.lineage import judged_deliveries
from orderloom.sales.loading import LoadResult, SalesStore
from orderloom.sales.reporting import SalesReport, analysis_levels
from orderloom.sources.files import Location
from orderloom.sources.stages import Stage
from orderloom.sources.tables import DELIVERED_SALES, PRODUCTS


class SalesPipeline:
    """Runs the load, extract and analyze stages in one output directory.

    Each stage reads only the previous stage's committed output, so any stage can be rerun
    independently after an interruption.
    """

    def __init__(self, output: Location) -> None:
        self.store = SalesStore(output / "carga")
        self.report = SalesReport(output / "relatorio")

    def run(
        self,
        period: Period,
        products: DataFrame,
        raw_sales: DataFrame,
        initial_sales: DataFrame | None = None,
    ) -> DataFrame:
        """Run all stages and return the period's overall, per-category and monthly totals."""
        self.load(products, raw_sales, initial_sales)
        self.extract(period)
        return self.analyze()

    def load(
        self,
        products: DataFrame,
        raw_sales: DataFrame,
        initial_sales: DataFrame | None = None,
    ) -> LoadResult:
        """Load raw sales records, first seeding a new store with ``initial_sales`` if given."""
        PRODUCTS.require_columns(products.columns)
        DELIVERED_SALES.require_columns(raw_sales.columns)
        if initial_sales is not None:
            self.store.initialize(initial_sales)
        return self.store.load(products, raw_sales)

    def extract(self, period: Period, raw_sales: DataFrame | None = None) -> Stage:
        """Extract a period's completed sales, with lineage to the last loaded ``raw_sales``."""
        store = self.store
        deliveries = (
            None
            if raw_sales is None
            else judged_deliveries(raw_sales, store.refused_files())
        )
        return self.report.extract(
            store.sales(), store.products(), period, deliveries=deliveries
        )

    def analyze(self) -> DataFrame:
        """Analyze the current extract and return its overall, per-category and monthly totals."""
        return analysis_levels(self.report.analyze())
