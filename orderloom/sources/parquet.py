"""Write Parquet tables and collect their metrics in the same pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from orderloom.sources.files import Location, create_scratch_folder
from orderloom.sources.tables import Table

# Caps rows per file so that each file is small enough for a task to hash in memory.
ROWS_PER_FILE = 1_000_000

# Parquet v2 pages delta-encode increasing keys and timestamps.
_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class WriteResult:
    """The location, schema, row count and requested metrics of a written table."""

    folder: Location
    schema: StructType
    count: int
    metrics: dict[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        """The table as read back from its files."""
        df = self.folder.spark.read.schema(self.schema).parquet(self.folder.path)
        if df.columns == self.schema.names:
            return df
        return df.selectExpr(self.schema.names)


def write_table(
    rows: DataFrame,
    folder: Location,
    *metrics: Column,
    partition_by: Sequence[str] = (),
    compact: bool = False,
) -> WriteResult:
    """Write ``rows`` as Parquet to ``folder``, which must not already exist.

    ``metrics`` are named aggregates. They are observed in the write stage, where Spark counts each
    partition once even if its task is retried. ``compact`` trades a slightly slower write for
    smaller files, which suits large, long-lived tables.
    """
    observation = Observation()
    writer = rows.observe(observation, expr("count(1) AS _count"), *metrics).write
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(*partition_by)
    if compact:
        writer.options(**_COMPRESSION_OPTIONS)
    writer.parquet(folder.path)
    observed_metrics = dict(observation.get)
    return WriteResult(
        folder, rows.schema, observed_metrics.pop("_count"), observed_metrics
    )


def read_table(folder: Location, table: Table) -> DataFrame:
    """Read ``<folder>/<table name>`` with the declared schema and column order."""
    df = folder.spark.read.schema(table.ddl).parquet((folder / table.name).path)
    return df.selectExpr(table.columns)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate the lineage of a reused DataFrame by writing it to the shared scratch folder."""
    return write_table(rows, create_scratch_folder(rows.sparkSession, prefix)).rows
