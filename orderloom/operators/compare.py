"""Table comparison: row-level diffs, column-level reconciliation and fingerprints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    sha2,
    struct,
    substring,
    when,
)

ADDED = "adicionado"
REMOVED = "removido"
CHANGED = "alterado"

DIFF_SUMMARY_SCHEMA = (
    "tabela string, iguais bigint, ausentes bigint, extras bigint, diferentes bigint"
)

# Digests are summed in fixed-width lanes of hex digits; ``LANE_SUMS`` is the type of the subtotals.
LANE_SUMS = "array<decimal(28, 0)>"
_LANES = 4
_LANE_DIGITS = 15


def align_by_key(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two tables on unique, non-null keys and compare the first table's columns.

    Non-key columns are returned as the structs ``antes`` and ``depois``, null where the row is
    missing. ``mudanca`` holds the change type, or null for equal rows. Comparison is null-safe.
    """
    value_struct = struct(*before_df.drop(*keys).columns)
    change_type = (
        when(isnull("antes"), ADDED)
        .when(isnull("depois"), REMOVED)
        .when(F.col("antes") != F.col("depois"), CHANGED)
    )
    return (
        before_df.select(*keys, value_struct.alias("antes"))
        .join(after_df.select(*keys, value_struct.alias("depois")), list(keys), "full")
        .withColumn("mudanca", change_type)
    )


def summarize_diff(
    name: str, expected_df: DataFrame, actual_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with the table name and counts of equal, missing, extra and changed rows."""
    return align_by_key(expected_df, actual_df, keys).agg(
        lit(name).alias("tabela"),
        count_if(isnull("mudanca")).alias("iguais"),
        count_if(F.col("mudanca") == REMOVED).alias("ausentes"),
        count_if(F.col("mudanca") == ADDED).alias("extras"),
        count_if(F.col("mudanca") == CHANGED).alias("diferentes"),
    )


def reconcile(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    left_only_label: str,
    right_only_label: str,
) -> DataFrame:
    """Count the unmatched keys on each side, the equal rows, and the mismatches per column.

    Always returns one row per finding (``achado``), with its key count in ``chaves`` and its
    lowest key in ``primeira_chave``.
    """
    conditions = {
        left_only_label: "depois IS NULL",
        right_only_label: "antes IS NULL",
        "igual": "mudanca IS NULL",
    }
    for column in left_df.drop(key).columns:
        conditions[column] = (
            f"mudanca = '{CHANGED}' AND NOT antes.{column} <=> depois.{column}"
        )
    agg_exprs = ", ".join(
        f"struct('{name}' AS achado, count_if({condition}) AS chaves, "
        f"min(if({condition}, {key}, NULL)) AS primeira_chave)"
        for name, condition in conditions.items()
    )
    totals_df = align_by_key(left_df, right_df, [key]).selectExpr(
        f"array({agg_exprs}) AS findings"
    )
    return totals_df.select(inline("findings"))


def fingerprint(df: DataFrame, text: Column, *group_cols: Column) -> DataFrame:
    """Count the rows of each group and sum 60 bits of the SHA-256 of each row's ``text``.

    A sum does not depend on row order or file layout, so two sites can compare copies by
    exchanging one number per group.
    """
    total = digest_sum(text).alias("impressao")
    return df.groupBy(*group_cols).agg(count("*").alias("linhas"), total)


def digest_sum(text: Column) -> Column:
    """Build the aggregate used by ``fingerprint``: a decimal string, "0" for empty input."""
    return hex_sums(sha2(text, 256), lanes=1)


def hex_sums(digest: Column, lanes: int = _LANES) -> Column:
    """Build an aggregate that sums each of a digest's first ``lanes`` chunks of 15 hex digits.

    With keyed digests, the result fingerprints a set of rows and cannot be forged without the key.
    """
    chunks = [
        substring(digest, 1 + _LANE_DIGITS * lane, _LANE_DIGITS)
        for lane in range(lanes)
    ]
    return _concat_sums(
        conv(chunk, 16, 10).cast("bigint").cast("decimal(28, 0)") for chunk in chunks
    )


def make_lane_sum_function() -> Callable[[pa.Array], pa.Array]:
    """Create a function that reduces an Arrow batch of SHA-256 hex digests to one ``LANE_SUMS``.

    It sums the digits by position, since converting each digest to numbers costs several times
    more than computing it.
    """

    # Nested so that it is pickled by value and executors need not import this package.
    def sum_lanes(digests: pa.Array) -> pa.Array:
        fixed_width = digests.drop_null().cast(pa.binary(64))
        codes = np.frombuffer(
            fixed_width.buffers()[1],
            np.uint8,
            64 * len(fixed_width),
            64 * fixed_width.offset,
        )
        digit_sums = (
            ((codes & 15) + 9 * (codes >> 6))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int64)
        )
        lanes = digit_sums[: _LANES * _LANE_DIGITS].reshape(_LANES, -1).tolist()
        totals = [
            sum(total * 16**n for n, total in enumerate(reversed(lane)))
            for lane in lanes
        ]
        return pa.array([totals], pa.list_(pa.decimal128(28, 0)))

    return sum_lanes


def lane_totals(subtotals_col: str) -> Column:
    """Aggregate a ``LANE_SUMS`` column, matching ``hex_sums`` over the underlying digests."""
    return _concat_sums(F.col(subtotals_col)[lane] for lane in range(_LANES))


def compute_table_hex_sums(df: DataFrame, digest: Column) -> str:
    """Compute ``hex_sums`` of a SHA-256 hex digest over a whole table, using per-batch subtotals."""
    sum_lanes = make_lane_sum_function()

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"somas": sum_lanes(batch["digest"])})

    subtotals_df = df.select(digest.alias("digest")).mapInArrow(
        sum_batches, f"somas {LANE_SUMS}"
    )
    return subtotals_df.agg(lane_totals("somas")).first()[0]


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a fast 64-bit row hash that, unlike Spark's built-in, is sensitive to null positions."""
    return expr(
        f"xxhash64({', '.join(f'{column} IS NULL, {column}' for column in columns)})"
    )


def checksum(columns: Sequence[str]) -> Column:
    """Build an order-independent checksum aggregate. It is not cryptographically secure."""
    return coalesce(
        F.sum(row_hash(columns).cast("decimal(28, 0)")).cast("string"), lit("0")
    )


def _concat_sums(columns: Iterable[Column]) -> Column:
    return concat_ws(
        " ", *[coalesce(F.sum(col).cast("string"), lit("0")) for col in columns]
    )
