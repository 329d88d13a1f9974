"""Resolve command-line options to paths, DataFrames and periods."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import InvalidArgument
from orderloom.learning.stages import read_raw_csv
from orderloom.period import Period
from orderloom.sources.csv import read_delivered_csv
from orderloom.sources.files import Location
from orderloom.sources.tables import RAW_ORDERS, Table


@dataclass(frozen=True)
class Request:
    """The Spark session and parsed options for a command."""

    spark: SparkSession
    options: Namespace

    def location(self, option_name: str) -> Location:
        """Return the path from a required option, raising ``InvalidArgument`` if it is missing."""
        if (path := getattr(self.options, option_name)) is None:
            raise InvalidArgument(f"this step needs --{option_name}")
        return Location(self.spark, path)

    def rows(self, option_name: str, table: Table) -> DataFrame:
        """Read a table from the CSV or Parquet path given in a required option."""
        source = self.location(option_name)
        if not source.name.endswith(".csv"):
            return table.read_path(self.spark, source.path)
        if table is RAW_ORDERS:
            return read_raw_csv(source, self.options.splittable)
        return read_delivered_csv(source, table, self.options.splittable)

    def rows_if_given(self, option_name: str, table: Table) -> DataFrame | None:
        """Read a table with ``rows``, or return None if the option is not set."""
        return (
            self.rows(option_name, table)
            if getattr(self.options, option_name)
            else None
        )

    def period(self) -> Period:
        """Parse ``--start`` and ``--end`` into a period. Both options are required."""
        if not (self.options.start and self.options.end):
            raise InvalidArgument("this step needs --start and --end")
        return Period.parse(self.options.start, self.options.end)
