"""Range clustering and data-skipping filters for integer columns."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, shiftright

from orderloom.operators.selection import column_extent

# Maximum number of ranges in a filter, and the number of equal-width bins used to choose them.
# Both affect only how much data is skipped.
MAX_RANGES = 64
_NUM_BINS = 4096


def cluster_by_range(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort so each file and page covers a narrow range of the first column."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate matching at least the values of ``column`` in ``df``.

    The widest gaps between those values are excluded, so a batch of new keys with a few old ones
    reads only a few files of a clustered table rather than everything in between.
    """
    low, high, count = column_extent(df, column)
    if not count:
        return lit(False)
    bin_expr = shiftright(column, ((high - low) // _NUM_BINS).bit_length())
    bounds_df = (
        df.filter(isnotnull(column)).groupBy(bin_expr).agg(F.min(column), F.max(column))
    )
    bin_bounds = sorted((start, end) for _, start, end in bounds_df.collect())
    gaps = [(end, start) for (_, end), (start, _) in pairwise(bin_bounds)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    edges = [low, *[edge for gap in sorted(widest_gaps) for edge in gap], high]
    ranges = zip(edges[::2], edges[1::2])
    return expr(
        " OR ".join(f"{column} BETWEEN {start}L AND {end}L" for start, end in ranges)
    )
