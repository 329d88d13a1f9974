"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from orderloom.runtime import fits_broadcast, get_parallelism

# Use several slices per task to smooth out imbalance from hash partitioning.
SLICES_PER_TASK = 4
MAX_SLICES = 10_000


@dataclass(frozen=True)
class SkewProfile:
    """A table's row distribution. It guides partitioning and never affects results.

    ``hot`` maps the hash of each key that exceeds one slice to the number of slices it needs.
    ``edges`` split the ordering column into slices with roughly equal row counts.
    """

    keys: Sequence[str]
    hot: dict[int, int]
    edges: list[float]

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.hot)
        return (
            expr(f"{_key_hash_sql(self.keys)} IN ({hashes})")
            if self.hot
            else lit(False)
        )

    def slices_of_key(self) -> Column:
        """Return the number of slices needed for each row's key."""
        map_entries = ", ".join(
            f"{key_hash}L, {num_slices}" for key_hash, num_slices in self.hot.items()
        )
        return when(
            self.is_hot(), expr(f"map({map_entries})[{_key_hash_sql(self.keys)}]")
        ).otherwise(1)


def profile_skew(
    df: DataFrame, keys: Sequence[str] = (), order: str | None = None
) -> SkewProfile:
    """Estimate hot keys and quantiles in one pass; ``MAX_SLICES`` bounds the result size."""
    num_slices = min(SLICES_PER_TASK * get_parallelism(df.sparkSession), MAX_SLICES)
    top_keys_sql = (
        f"approx_top_k({_key_hash_sql(keys)}, {num_slices}, {8 * num_slices})"
        if keys
        else "NULL"
    )
    quantiles_sql = quantile_boundaries_sql(order, num_slices) if order else "NULL"
    # Coalescing bounds the number of sketches to merge, regardless of the input file count.
    total_count, key_counts, edges = (
        df.coalesce(num_slices)
        .selectExpr("count(1)", top_keys_sql, quantiles_sql)
        .first()
    )
    slices_per_key = {
        key_hash: math.ceil(count * num_slices / total_count)
        for key_hash, count in key_counts or []
    }
    return SkewProfile(
        keys,
        {key_hash: n for key_hash, n in slices_per_key.items() if n > 1},
        edges or [],
    )


def quantile_boundaries_sql(column: str, num_bins: int) -> str:
    """Build a SQL aggregate for equal-frequency bin edges, accurate to a quarter of a bin."""
    probabilities = ", ".join(f"{i / num_bins}D" for i in range(1, num_bins))
    return (
        f"percentile_approx(double({column}), array({probabilities}), {4 * num_bins})"
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    The lookup is broadcast if it passes the size check. Otherwise a shuffle join is used: rows with
    hot keys are salted by ``spread_by``, columns that vary within a key, and only the lookup rows
    for those keys are replicated. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    ``shaped_like`` has the same hot keys as ``df`` and is cheaper to profile.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    skew_profile = profile_skew(df if shaped_like is None else shaped_like, on)
    if not skew_profile.hot:
        return df.join(lookup_df, list(on), how)
    num_salts = skew_profile.slices_of_key()
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    # Align the join key types, because equal numbers of different types hash differently.
    aligned_df = lookup_df.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in on}
    )
    replicated_df = aligned_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
