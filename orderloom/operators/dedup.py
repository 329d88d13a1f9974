"""Deduplication and upsert helpers. Deduplication pre-aggregates hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    col,
    count,
    max_by,
    min_by,
    struct,
)
from pyspark.sql.types import IntegralType

from orderloom.operators.compare import row_hash
from orderloom.operators.ranges import build_range_filter
from orderloom.operators.skew import profile_skew
from orderloom.runtime import estimate_size_bytes, fits_broadcast

_PREFILTER_SIZE_RATIO = 8


def latest_per_key(
    df: DataFrame, key: str, order_col: str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_col`` per key, plus per-key ``extra_aggs``."""
    return _select_row_per_key(max_by, df, key, order_col, extra_aggs)


def earliest_per_key(
    df: DataFrame, key: str, order_col: str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key, plus per-key ``extra_aggs``."""
    return _select_row_per_key(min_by, df, key, order_col, extra_aggs)


def prefilter_by_keys(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    clustered_by: str | None = None,
) -> DataFrame:
    """Prefilter ``existing_df`` for a join, keeping at least the keys found in ``incoming_df``.

    A much larger table is filtered during the scan so the join does not have to shuffle all of it.
    The scan also skips files and pages whose ``clustered_by`` range does not overlap the incoming
    rows. ``clustered_by`` is an integer column determined by the key and defaults to the key.
    """
    incoming_keys = incoming_df.select(key)
    existing_keys = existing_df.select(key)
    cluster_col = clustered_by or key
    if fits_broadcast(existing_df) or estimate_size_bytes(
        existing_keys
    ) <= _PREFILTER_SIZE_RATIO * estimate_size_bytes(incoming_keys):
        return existing_df
    if isinstance(incoming_df.schema[cluster_col].dataType, IntegralType):
        existing_df = existing_df.filter(build_range_filter(incoming_df, cluster_col))
    return existing_df.join(incoming_keys.distinct(), key, "left_semi")


def filter_new_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return incoming rows whose key is not in ``existing_df``. Expects one row per key."""
    return incoming_df.join(
        prefilter_by_keys(existing_df.select(key), incoming_df, key), key, "left_anti"
    )


def filter_upsert_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Return the incoming rows to upsert: those with a new key or a strictly greater ``order_col``.

    Both inputs must have one row per key. The replaced row is added as ``antes``, null for inserts.
    """
    previous_df = existing_df.select(
        key, struct(*existing_df.drop(key).columns).alias("antes")
    )
    return incoming_df.join(previous_df, key, "left").filter(
        f"antes IS NULL OR {order_col} > antes.{order_col}"
    )


def deduplicate_and_drop_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Remove exact duplicates and drop every key that has conflicting rows.

    Comparisons are null-safe, including on the key. Rows sharing a key are compared by 64-bit hash.
    """
    value_cols = df.drop(key).columns
    all_identical = (F.min("_hash") == F.max("_hash")).alias("_are_copies")
    grouped = df.withColumn("_hash", row_hash(value_cols)).groupBy(key)
    deduplicated_df = grouped.agg(
        any_value(struct(*value_cols)).alias("_row"), all_identical
    )
    return deduplicated_df.filter("_are_copies").select(key, "_row.*")


def count_distinct_versions(df: DataFrame, key: str) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``copias``.

    ``versoes`` counts the distinct rows per key, treating null as a regular key. Non-skewed keys
    are repartitioned by key, so both counts share one shuffle. Hot keys are partitioned by all
    columns instead and joined to a broadcast table with one version count per hot key.
    """
    skew_profile = profile_skew(df, [key])
    occurrence_count = count("*").alias("copias")
    non_skewed_df = (
        df.filter(~skew_profile.is_hot())
        .repartition(key)
        .groupBy(df.columns)
        .agg(occurrence_count)
    )
    counted_df = non_skewed_df.withColumn(
        "versoes", count("*").over(Window.partitionBy(key))
    )
    if not skew_profile.hot:
        return counted_df
    skewed_df = (
        df.filter(skew_profile.is_hot()).groupBy(df.columns).agg(occurrence_count)
    )
    version_counts_df = skewed_df.groupBy(col(key).alias("_key")).agg(
        count("*").alias("versoes")
    )
    join_condition = col(key).eqNullSafe(col("_key"))
    return counted_df.unionByName(
        skewed_df.join(broadcast(version_counts_df), join_condition).drop("_key")
    )


def _select_row_per_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    key: str,
    order_col: str,
    extra_aggs: dict[str, Column],
) -> DataFrame:
    selected_row = agg_func(struct(*df.drop(key).columns), order_col).alias("_row")
    aggregated_df = df.groupBy(key).agg(
        selected_row, *[agg.alias(name) for name, agg in extra_aggs.items()]
    )
    return aggregated_df.select(key, "_row.*", *extra_aggs)
