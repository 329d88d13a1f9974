"""Compare two published versions and flag row count changes that exceed a threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
)

from orderloom.functions.dates import format_year_month
from orderloom.functions.money import REVENUE
from orderloom.operators.compare import align_by_key
from orderloom.runtime import create_literal_df, union_all

TOTAL = "total"

_SIDES = ("antes", "depois")


@dataclass(frozen=True)
class VersionComparison:
    """The published rows of two versions and the newer version's alert threshold in percent."""

    before: DataFrame
    after: DataFrame
    alert_percent: float

    def changed_orders(self) -> DataFrame:
        """Return added, removed and modified orders with their revenue in both versions."""
        revenue_exprs = [f"{side}.{REVENUE} AS faturamento_{side}" for side in _SIDES]
        changed_df = self._pairs().filter("mudanca IS NOT NULL")
        return changed_df.selectExpr("pedido_id", "mudanca", *revenue_exprs)

    def report(self) -> DataFrame:
        """Summarize changes overall and by month.

        An order whose month changes counts as removed from the old month and added to the new one.
        """
        months = {side: format_year_month(f"{side}.data_venda") for side in _SIDES}
        periods = array_distinct(array(lit(TOTAL), *months.values()))
        period = col("periodo")
        sides_in_period = {
            s: when((period == TOTAL) | (period == months[s]), col(s)) for s in _SIDES
        }
        aligned_df = (
            self._pairs()
            .withColumn("periodo", explode(periods))
            .filter(period.isNotNull())
        )
        total_placeholder_df = create_literal_df(
            aligned_df.sparkSession, "periodo string", [{"periodo": TOTAL}]
        )
        counts_df = count_changes(
            union_all([aligned_df.withColumns(sides_in_period), total_placeholder_df]),
            ["periodo"],
        )
        return with_volume_alert(counts_df, lit(self.alert_percent))

    def _pairs(self) -> DataFrame:
        return align_by_key(self.before, self.after, ["pedido_id"])


def count_changes(
    aligned_df: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute before/after row counts, change counts by type and the revenue delta per group."""
    revenue_before, revenue_after = [
        f"coalesce(sum({side}.{REVENUE}), 0)" for side in _SIDES
    ]
    return aligned_df.groupBy(*group_keys).agg(
        *extra_aggs,
        expr("count(antes) AS linhas_de"),
        expr("count(depois) AS linhas_para"),
        expr("count(depois) FILTER (WHERE antes IS NULL) AS adicionados"),
        expr("count(antes) FILTER (WHERE depois IS NULL) AS removidos"),
        expr("count_if(antes != depois) AS alterados"),
        expr(f"{revenue_after} - {revenue_before} AS delta_{REVENUE}"),
    )


def with_volume_alert(counts_df: DataFrame, threshold_percent: Column) -> DataFrame:
    """Add the percent change in row count and whether its absolute value exceeds the threshold.

    The check uses decimal multiplication, so a change exactly at the threshold never alerts.
    """
    previous_count = expr("nullif(linhas_de, 0)")
    scaled_delta = expr("100 * (linhas_para - linhas_de)")
    scaled_threshold = previous_count.cast(
        "decimal(15, 0)"
    ) * threshold_percent.try_cast("decimal(22, 12)")
    return counts_df.withColumns(
        {
            "variacao_linhas_percentual": scaled_delta / previous_count,
            "alerta_volume": coalesce(
                F.abs(scaled_delta) > scaled_threshold, lit(False)
            ),
        }
    )
