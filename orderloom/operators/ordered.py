"""Order-dependent calculations that avoid moving a whole table or hot group into one task.

A plain window sorts each group in a single task. Here the ordering column is split into slices of
roughly equal size, the window runs within each slice, and a small table of per-slice aggregates
supplies the result for preceding slices. Slice boundaries are literals in the query plan, so a
task retried after executor loss sees the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from orderloom.errors import InvalidArgument
from orderloom.operators.skew import SkewProfile, profile_skew

SLICE = "_slice"
_UNSLICED = -1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows that can be computed per slice.

    ``in_window`` aggregates values over an ordered window. ``of_slice`` is the equivalent for
    unordered values, given the ordering column. ``combine`` merges the result for preceding slices
    with the result within the row's own slice.
    """

    value: Column
    in_window: Callable[[Column], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def count_before() -> RunningAggregate:
    """Build a running count of preceding rows."""
    return RunningAggregate(
        lit(1),
        F.sum,
        lambda column, _order_col: F.sum(column),
        lambda prefix, local: zeroifnull(prefix) + zeroifnull(local),
    )


def max_before(expr: str) -> RunningAggregate:
    """Build a running maximum of a SQL expression over preceding rows."""
    return RunningAggregate(
        F.expr(expr), F.max, lambda column, _order_col: F.max(column), greatest
    )


def first_before(expr: str) -> RunningAggregate:
    """Build an aggregate for the first non-null value of a SQL expression in preceding rows."""
    return RunningAggregate(
        F.expr(expr),
        lambda column: first(column, ignorenulls=True),
        lambda column, order_col: min_by(column, when(column.isNotNull(), order_col)),
        coalesce,
    )


def last_before(expr: str) -> RunningAggregate:
    """Build an aggregate for the last non-null value of a SQL expression in preceding rows."""
    return RunningAggregate(
        F.expr(expr),
        lambda column: last(column, ignorenulls=True),
        lambda column, order_col: max_by(column, when(column.isNotNull(), order_col)),
        lambda prefix, local: coalesce(local, prefix),
    )


def with_running_aggregates(
    df: DataFrame,
    order_col: str,
    group_cols: Sequence[str] = (),
    shaped_like: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the rows preceding each row in its group.

    ``order_col`` must be numeric and unique within a group. Rows with a null in ``group_cols`` are
    dropped. Only hot groups are sliced; the others cost the same as a plain window.
    ``shaped_like`` is a similarly distributed DataFrame that is cheaper to scan than ``df`` and is
    profiled for skew instead.
    """
    not_null_filter = " AND ".join(f"{key} IS NOT NULL" for key in group_cols) or "true"
    df = df.filter(not_null_filter)
    skew_profile = profile_skew(
        df if shaped_like is None else shaped_like.filter(not_null_filter),
        group_cols,
        order_col,
    )
    if group_cols and not skew_profile.hot:
        return _apply_window_aggregates(df, group_cols, order_col, aggregates)
    sliced_df = with_slice(df, order_col, skew_profile)
    skewed_df = sliced_df.filter(skew_profile.is_hot()) if group_cols else sliced_df
    return _aggregate_across_slices(
        sliced_df, skewed_df, group_cols, order_col, aggregates
    ).select(*df.columns, *aggregates)


def with_running_aggregates_by_slice(
    df: DataFrame,
    order_col: str,
    slice_expr: Column,
    group_cols: Sequence[str] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like ``with_running_aggregates``, but with predefined slices and any ``order_col`` type.

    ``slice_expr`` must be non-decreasing in ``order_col``.
    """
    sliced_df = df.withColumn(SLICE, slice_expr)
    return _aggregate_across_slices(
        sliced_df, sliced_df, group_cols, order_col, aggregates
    ).select(*df.columns, *aggregates)


def with_slice(df: DataFrame, order_col: str, skew_profile: SkewProfile) -> DataFrame:
    """Add ``SLICE``, which increases with ``order_col`` in hot groups and is constant in others."""
    sliced_df = with_bucket(df, order_col, skew_profile.edges, SLICE)
    if not skew_profile.keys:
        return sliced_df
    return sliced_df.withColumn(
        SLICE, when(skew_profile.is_hot(), col(SLICE)).otherwise(_UNSLICED)
    )


def with_bucket(
    df: DataFrame, input_col: str, edges: Iterable[float], output_col: str
) -> DataFrame:
    """Add a bucket index: the number of ``edges`` at or below the value. Nulls are preserved."""
    finite_edges = sorted(set(filter(math.isfinite, edges))) or [0.0]
    splits = [-math.inf, *finite_edges, math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col, handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn(output_col, col(output_col).cast("int"))


def preceding_rows_window(group_cols: Sequence[str], order_col: str) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def batch_number(row_index: str, batch_size: int) -> Column:
    """Return the 1-based batch number for a 0-based row index and a fixed ``batch_size``."""
    if batch_size < 1:
        raise InvalidArgument(f"a batch must hold at least one row, not {batch_size}")
    return F.expr(f"{row_index} div {batch_size:d} + 1")


def rank_top_n(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1 in ``posicao``. Each task keeps only ``n`` rows."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("posicao", row_number().over(Window.orderBy(*order_by)))


def _apply_window_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = preceding_rows_window(group_cols, order_col)
    return df.withColumns(
        {
            name: agg.in_window(agg.value).over(window)
            for name, agg in aggregates.items()
        }
    )


def _aggregate_across_slices(
    sliced_df: DataFrame,
    skewed_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Run the windows per slice, then merge in the totals of preceding slices in ``skewed_df``."""
    partition_cols = [*group_cols, SLICE]
    slice_totals_df = skewed_df.groupBy(partition_cols).agg(
        *[
            agg.of_slice(agg.value, col(order_col)).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    slice_window = preceding_rows_window(group_cols, SLICE)
    prefix_df = slice_totals_df.select(
        *partition_cols,
        *[
            agg.in_window(col(name)).over(slice_window).alias(f"_{name}")
            for name, agg in aggregates.items()
        ],
    )
    return (
        _apply_window_aggregates(sliced_df, partition_cols, order_col, aggregates)
        .join(prefix_df, partition_cols, "left")
        .withColumns(
            {
                name: agg.combine(col(f"_{name}"), col(name))
                for name, agg in aggregates.items()
            }
        )
    )
