"""Small helpers around running Spark jobs: sizes, side-by-side actions, literal rows."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.errors import QualityError

logger = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def utc_now() -> str:
    """The current time as ISO text in UTC, with six fraction digits."""
    return datetime.now(UTC).isoformat(timespec="microseconds")


def get_parallelism(spark: SparkSession) -> int:
    """How many tasks a wide stage is meant to have in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Spark's own size estimate, derived from the sizes of the input files. Runs no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= limit


def repartition_small_input(
    rows: DataFrame, *key: str, is_range: bool = False
) -> DataFrame:
    """Spread an input that is too small to give every core a split, ahead of costly row work.

    ``is_range`` says that the rows are one stretch of a sorted table, and so lie in only some of
    its splits. A table that fills every core is returned as it is, so the shuffle never grows
    with the data.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    conf = spark._jsparkSession.sessionState().conf()
    split_bytes = (
        conf.filesMaxPartitionBytes() if is_range else conf.filesOpenCostInBytes()
    )
    return (
        rows.repartition(cores, *key)
        if estimate_size_bytes(rows) < cores * split_bytes
        else rows
    )


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add costly columns so that each is computed once per row, however many filters use it.

    Spark copies an ordinary column's expression into every filter that it pushes down. It cannot
    do so with the output of a generator, here one that yields exactly one row.
    """
    computed = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline(array(computed)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Submit independent Spark actions side by side and return their results in order.

    All actions have ended by the time a failure is raised, so the caller can clean up safely.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any]] = ()
) -> DataFrame:
    """A DataFrame of a few rows that the caller holds, such as parameters; absent keys are null."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """The rows of several tables, matched by column name; a column that one lacks is null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tables
    )


def empty_on_quality_error(schema: str) -> Callable[[Query], Query]:
    """Make a query log the reason and return no rows when its data is refused for quality."""

    def decorate(query: Query) -> Query:
        @functools.wraps(query)
        def guarded(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except QualityError as refusal:
                logger.warning("%s was refused: %s", query.__name__, refusal)
                return create_literal_df(spark, schema)

        return guarded

    return decorate
