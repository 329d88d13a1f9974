"""Streaming sales aggregates, updated incrementally as sales arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.functions.money import AMOUNT_TYPES, sum_columns
from orderloom.sales import indicators
from orderloom.sales.rules import COMPLETED
from orderloom.sources.commits import StoredTable
from orderloom.sources.files import Location
from orderloom.streaming.portions import AggregateStream


class SalesSummaryStream(AggregateStream):
    """Completed sales by month and category; late sales count toward the month they occurred in.

    Each micro-batch is pre-aggregated by product so a hot key is joined to the catalog only once.
    """

    table = StoredTable(
        "resumo_vendas",
        {"mes": "string", "categoria": "string", "vendas": "bigint", **AMOUNT_TYPES},
    )

    def __init__(self, root: Location, products: DataFrame) -> None:
        super().__init__(root)
        self._products = products

    def _aggregate(self, batch_df: DataFrame) -> DataFrame:
        completed_df = batch_df.filter(batch_df["status"] == COMPLETED)
        return indicators.product_figures(
            completed_df, self._products, indicators.month()
        )

    def _merge(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("mes", "categoria").agg(
            *sum_columns("vendas", *AMOUNT_TYPES)
        )
