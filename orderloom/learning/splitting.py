"""Temporal train/validation/test split, with embargo periods to prevent label leakage."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from orderloom.errors import IntegrityError, QualityError
from orderloom.learning.cleaning import LABEL

TRAIN, VALIDATION, TEST = PARTITIONS = ("treino", "validacao", "teste")
EMBARGO = "embargo"

# Labels become available a week after the order. Cutoffs are at 60% and 80% of the distinct days.
LABEL_DELAY = timedelta(days=7)
VALIDATION_PERCENT = 60
TEST_START_PERCENT = 80
MIN_DAYS = 60


@dataclass(frozen=True)
class TemporalSplit:
    """The validation and test cutoff dates, and the resulting order count per partition."""

    validation_cut: date
    test_cut: date
    sizes: dict[str, int]

    @classmethod
    def fit(cls, orders: DataFrame) -> TemporalSplit:
        """Compute the cutoffs, raising ``QualityError`` unless all three partitions are usable.

        Collects one row per distinct day, so driver memory depends on date range, not data volume.
        """
        daily_counts_df = orders.groupBy("data_pedido").agg(count("*"), F.sum(LABEL))
        daily_counts = sorted(daily_counts_df.collect())
        if len(daily_counts) < MIN_DAYS:
            raise QualityError(
                f"a split needs {MIN_DAYS} distinct days, not {len(daily_counts)}"
            )
        cutoffs = [
            daily_counts[len(daily_counts) * percent // 100][0]
            for percent in (VALIDATION_PERCENT, TEST_START_PERCENT)
        ]
        date_ranges = _partition_date_ranges(*cutoffs)
        sizes, delay_counts = Counter(), Counter()
        for day, order_count, delay_count in daily_counts:
            name = next(
                (n for n, (start, end) in date_ranges.items() if start <= day <= end),
                EMBARGO,
            )
            sizes[name] += order_count
            delay_counts[name] += delay_count
        if empty_partitions := [name for name in PARTITIONS if not sizes[name]]:
            raise QualityError(
                f"the split leaves {' and '.join(empty_partitions)} without orders"
            )
        if delay_counts[TRAIN] in (0, sizes[TRAIN]):
            raise QualityError(
                "the train partition needs both late and punctual orders"
            )
        return cls(*cutoffs, {name: sizes[name] for name in (*PARTITIONS, EMBARGO)})

    def assign(self, orders: DataFrame) -> DataFrame:
        """Add each order's label availability date and partition, ``particao``."""
        when_clauses = " ".join(
            f"WHEN {self._in_span(name)} THEN '{name}'" for name in PARTITIONS
        )
        return orders.selectExpr(
            "*",
            f"date_add(data_pedido, {LABEL_DELAY.days}) AS rotulo_disponivel",
            f"CASE {when_clauses} ELSE '{EMBARGO}' END AS particao",
        )

    def is_in(self, partition: str) -> Column:
        """Return a partition's date predicate, which allows pushdown, unlike a ``particao`` filter."""
        if partition == EMBARGO:
            return ~expr(" OR ".join(map(self._in_span, PARTITIONS)))
        return expr(self._in_span(partition))

    def report(self, split_df: DataFrame) -> DataFrame:
        """Report each partition's row, day and delay counts and date range, plus the cutoffs."""
        return split_df.groupBy("particao").agg(
            count("*").alias("linhas"),
            count_distinct("data_pedido").alias("dias"),
            F.sum(LABEL).alias("atrasados"),
            F.min("data_pedido").alias("inicio"),
            F.max("data_pedido").alias("fim"),
            lit(self.validation_cut).alias("corte_validacao"),
            lit(self.test_cut).alias("corte_teste"),
        )

    def require_cover(self, split_df: DataFrame) -> None:
        """Raise ``IntegrityError`` unless the partitions contain every order exactly once."""
        row_count, distinct_order_count = split_df.agg(
            count("particao"), count_distinct("pedido_id")
        ).first()
        if not row_count == distinct_order_count == sum(self.sizes.values()):
            raise IntegrityError("the partitions do not hold every order exactly once")

    def as_document(self) -> dict[str, Any]:
        """Return the split as a JSON-serializable dict for reports."""
        return {
            "corte_validacao": self.validation_cut.isoformat(),
            "corte_teste": self.test_cut.isoformat(),
            "linhas": self.sizes,
        }

    def _in_span(self, partition: str) -> str:
        start, end = _partition_date_ranges(self.validation_cut, self.test_cut)[
            partition
        ]
        return f"data_pedido BETWEEN DATE '{start}' AND DATE '{end}'"


def filter_partitions(split_df: DataFrame, *partitions: str) -> DataFrame:
    """Return the rows in the given partitions."""
    return split_df.filter(col("particao").isin(*partitions))


def _partition_date_ranges(
    validation_cutoff: date, test_cutoff: date
) -> dict[str, tuple[date, date]]:
    """Return each partition's inclusive date range; the gaps between them are embargo periods."""
    embargo_offset = LABEL_DELAY + timedelta(days=1)
    return {
        TRAIN: (date.min, validation_cutoff - embargo_offset),
        VALIDATION: (validation_cutoff, test_cutoff - embargo_offset),
        TEST: (test_cutoff, date.max),
    }
