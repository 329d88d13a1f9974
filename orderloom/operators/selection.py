"""Exact order statistics and quantiles without sorting or collecting the table.

Each pass builds a histogram with a bounded number of bins. The counts identify the bin containing
the target rank, and the next pass subdivides only that bin. This usually takes two or three scans,
and only bin summaries are shuffled or collected.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log1p, shiftright, signum

# Each pass splits an integer range into up to 2 ** 10 bins, as later passes read little of a
# sorted table. Doubles use more bins because every pass is a full scan.
_INTEGER_BIN_BITS = 10
_DOUBLE_BINS = 4096

# Bins per factor of e in the first pass over doubles; 91,000 such bins cover all doubles.
_BINS_PER_LOG_UNIT = 64


class HistogramBin(NamedTuple):
    """The observed minimum, maximum and row count of a range of values."""

    low: float
    high: float
    rows: int


class _RankInBin(NamedTuple):
    """The 1-based rank of a target value within the bin that contains it."""

    cell: HistogramBin
    rank: int

    @property
    def value(self) -> float | None:
        """The target value if the bin's bounds determine it, otherwise None."""
        if self.rank == 1 or self.cell.low == self.cell.high:
            return self.cell.low
        return self.cell.high if self.rank == self.cell.rows else None

    def among(self, sub_bins: Iterable[HistogramBin]) -> _RankInBin:
        """Locate this rank among the ``sub_bins`` that fall within the current bin."""
        return _locate(
            (b for b in sub_bins if self.cell.low <= b.low <= self.cell.high), self.rank
        )


class _IntegerColumn(NamedTuple):
    """An integer column restricted to the rows matching the ``counted`` predicate."""

    rows: DataFrame
    column: str
    counted: Column

    def divide(self, ranges: Sequence[HistogramBin]) -> list[HistogramBin]:
        """Split the ranges into bins in one pass, pushing the range filter down to the scan."""
        max_width = max(high - low for low, high, _ in ranges)
        bin_expr = shiftright(
            "valor", max(max_width.bit_length() - _INTEGER_BIN_BITS, 0)
        )
        range_filter = " OR ".join(
            f"{self.column} BETWEEN {low}L AND {high}L" for low, high, _ in ranges
        )
        values_df = (
            self.rows.filter(range_filter)
            .filter(self.counted)
            .selectExpr(f"{self.column} AS valor")
        )
        return _collect_cells_by_group(values_df, lit(self.column), bin_expr)[
            self.column
        ]

    def pin_down(self, targets: list[_RankInBin]) -> list[int]:
        """Refine the bins until every target rank resolves to an exact value."""
        while unresolved_bins := [
            target.cell for target in targets if target.value is None
        ]:
            sub_bins = self.divide(unresolved_bins)
            targets = [
                target.among(sub_bins) if target.value is None else target
                for target in targets
            ]
        return [target.value for target in targets]


def column_extent(df: DataFrame, column: str) -> HistogramBin:
    """Return a column's min, max and non-null count; the bounds are None if it has no values."""
    return HistogramBin(*df.agg(F.min(column), F.max(column), count(column)).first())


def nth_smallest(
    df: DataFrame, column: str, rank: int, search_range: HistogramBin
) -> int | None:
    """Return the integer at 1-based ``rank`` in ``search_range``, or None if it has too few rows.

    The first pass scans a prefix sized from the range's density, and every range filter is pushed
    down to the scan, so finding a low rank reads only a small part of a large table.
    """
    int_column = _IntegerColumn(df, column, lit(True))
    low = search_range.low
    scan_width = 2 * rank * (search_range.high - low + 1) // search_range.rows
    while low <= search_range.high:
        high = min(search_range.high, low + scan_width)
        bins = int_column.divide([HistogramBin(low, high, search_range.rows)])
        if rank <= _total_rows(bins):
            return int_column.pin_down([_locate(bins, rank)])[0]
        low = high + 1
        scan_width = 16 * scan_width + 1
        rank = rank - _total_rows(bins)
    return None


def integer_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[Fraction], counted: Column
) -> list[int]:
    """Return nearest-rank quantiles of the rows matching ``counted``; empty if none match.

    ``counted`` may be expensive: after the first pass it is evaluated only near the target values.
    """
    int_column = _IntegerColumn(df, column, counted)
    extent = column_extent(df, column)
    bins = int_column.divide([extent]) if extent.rows else []
    ranks = [math.ceil(p * _total_rows(bins)) for p in probabilities] if bins else []
    return int_column.pin_down([_locate(bins, rank) for rank in ranks])


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles of finite values, omitting all-null columns.

    Avoids Spark's exact ``percentile``, which gathers all distinct values of a column in one task.
    """
    values_df = unpivot_numeric_columns(df, columns).filter("valor IS NOT NULL")
    log_bin_expr = floor(signum("valor") * log1p(F.abs("valor")) * _BINS_PER_LOG_UNIT)
    histograms = _collect_cells_by_group(values_df, "atributo", log_bin_expr)
    positions = {
        c: [(_total_rows(histograms[c]) - 1) * p for p in probabilities]
        for c in histograms
    }
    targets = {
        (column, index): _locate(histograms[column], index + 1)
        for column in histograms
        for position in positions[column]
        for index in (math.floor(position), math.ceil(position))
    }
    while unresolved := {
        key: target for key, target in targets.items() if target.value is None
    }:
        sub_bins = _split_ranges(
            values_df,
            {(column, target.cell) for (column, _), target in unresolved.items()},
        )
        for (column, index), target in unresolved.items():
            targets[column, index] = target.among(sub_bins[column, target.cell])

    def interpolate(column: str, position: float) -> float:
        lower = targets[column, math.floor(position)].value
        upper = targets[column, math.ceil(position)].value
        return lower + (upper - lower) * (position % 1)

    return {
        c: [interpolate(c, position) for position in positions[c]] for c in positions
    }


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``atributo`` (column name) and ``valor`` (value as a double)."""
    # Adding zero normalizes -0.0 to 0.0.
    stack_args = ", ".join(f"'{column}', {column} + 0D" for column in columns)
    return df.selectExpr(
        *id_cols, f"stack({len(columns)}, {stack_args}) AS (atributo, valor)"
    )


def _total_rows(bins: Iterable[HistogramBin]) -> int:
    return sum(hist_bin.rows for hist_bin in bins)


def _locate(bins: Iterable[HistogramBin], rank: int) -> _RankInBin:
    for hist_bin in sorted(bins):
        if rank <= hist_bin.rows:
            return _RankInBin(hist_bin, rank)
        rank -= hist_bin.rows
    raise RuntimeError("the input changed between two passes over it")


def _split_ranges(
    values_df: DataFrame, ranges: set[tuple[str, HistogramBin]]
) -> dict[tuple[str, HistogramBin], list[HistogramBin]]:
    """Split disjoint ranges of doubles, given as (column, bin) pairs, into sub-bins in one pass."""
    ranges_by_id = dict(enumerate(ranges))
    when_clauses = " ".join(
        f"WHEN valor BETWEEN {low!r}D AND {high!r}D AND atributo = '{column}' "
        f"THEN struct({range_id} AS number, (valor - {low!r}D) / {high - low!r}D AS share)"
        for range_id, (column, (low, high, _)) in ranges_by_id.items()
    )
    in_range_df = values_df.selectExpr(
        "valor", f"CASE {when_clauses} END AS range"
    ).filter("range IS NOT NULL")
    histograms = _collect_cells_by_group(
        in_range_df, "range.number", floor(col("range.share") * _DOUBLE_BINS)
    )
    return {key: histograms[range_id] for range_id, key in ranges_by_id.items()}


def _collect_cells_by_group(
    values_df: DataFrame, group_col: Column | str, bin_expr: Column
) -> dict[str | int, list[HistogramBin]]:
    histogram_df = values_df.groupBy(group_col, bin_expr).agg(
        F.min("valor"), F.max("valor"), count("valor")
    )
    histograms = defaultdict(list)
    for group_key, _, *bin_stats in histogram_df.collect():
        histograms[group_key].append(HistogramBin(*bin_stats))
    return histograms
