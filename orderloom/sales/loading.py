"""Storage for sales and products, with incremental loading of deliveries."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, monotonically_increasing_id

from orderloom.operators.rules import any_column_matches, failed_rules, require_valid
from orderloom.runtime import run_concurrently, union_all
from orderloom.sales.deliveries import (
    filter_accepted_lines,
    validate_files,
    get_new_sales,
)
from orderloom.sources.commits import Store, StoredTable, Transaction
from orderloom.sources.csv import read_delivered_csv, read_csv_files_permissive
from orderloom.sources.files import Location, temporary_folder
from orderloom.sources.parquet import materialize, write_table
from orderloom.sources.tables import DELIVERED_SALES, PRODUCTS, SALES

logger = logging.getLogger(__name__)

CATALOG = StoredTable(PRODUCTS.name, PRODUCTS.types)
STORED_SALES = StoredTable(SALES.name, {**SALES.types, "arquivo": "string"})
REJECTED_FILES = StoredTable(
    "remessas_recusadas",
    {"arquivo": "string", "linhas": "bigint", "invalidas": "bigint"},
)


@dataclass(frozen=True)
class LoadResult:
    """Counts of the sales inserted and files rejected by a load."""

    inserted_sales: int
    refused_files: int


class SalesStore:
    """Append-only store of sales and products. Stored rows are immutable."""

    def __init__(self, root: Location) -> None:
        self._store = Store(root)

    def initialize(self, sales: DataFrame) -> None:
        """Seed the store with pre-validated sales. Does nothing if it already has commits."""
        SALES.require_columns(sales.columns)
        snapshot = self._store.snapshot()
        if not snapshot.number:
            with self._store.transaction(snapshot) as transaction:
                transaction.append(STORED_SALES, sales.withColumn("arquivo", lit(None)))

    def load(self, products_df: DataFrame, lines_df: DataFrame) -> LoadResult:
        """Insert new products, then new sales from every file that has no invalid lines.

        The load commits atomically and inserts only new keys, so it is idempotent and an
        interrupted run never leaves a file partially loaded.
        """
        PRODUCTS.require_columns(products_df.columns)
        DELIVERED_SALES.require_columns(lines_df.columns)
        with self._store.transaction() as transaction:
            _add_products(transaction, products_df)
            validation_df = validate_files(
                lines_df, transaction.preview().read(CATALOG)
            )
            rejected = transaction.replace(
                REJECTED_FILES, validation_df.filter("NOT aceito")
            )
            accepted_df = filter_accepted_lines(lines_df, rejected.rows)
            stored_df = transaction.base.read(STORED_SALES)
            inserted = transaction.append(
                STORED_SALES, get_new_sales(accepted_df, stored_df)
            )
        logger.info(
            "inserted %d sales and refused %d files", inserted.count, rejected.count
        )
        return LoadResult(inserted.count, rejected.count)

    def load_csv(self, products_path: Location, lines_path: Location) -> LoadResult:
        """Run ``load`` on CSV files with a header row."""
        return self.load(
            read_delivered_csv(products_path, PRODUCTS),
            read_delivered_csv(lines_path, DELIVERED_SALES),
        )

    def sales(self) -> DataFrame:
        """Return all stored sales, with each sale's source file in ``arquivo``."""
        return self._store.snapshot().read(STORED_SALES)

    def products(self) -> DataFrame:
        """Return the stored product catalog."""
        return self._store.snapshot().read(CATALOG)

    def refused_files(self) -> DataFrame:
        """Return the files rejected by the latest load, with total and invalid line counts."""
        return self._store.snapshot().read(REJECTED_FILES)


def read_delivery_files(folder: Location, splittable: bool = False) -> DataFrame:
    """Read sales lines from plain CSV files, treating each file as one delivery.

    A malformed line or missing header produces a row of nulls, so only that file is rejected.
    Arrival order follows file name order. The result is materialized so that every downstream
    step sees the same sequence numbers.
    """
    with temporary_folder(folder.spark, "parsed-lines") as temp_folder:
        parsed_df = write_table(
            read_csv_files_permissive(folder, SALES, splittable), temp_folder
        ).rows
        has_header = min_by("is_header", "place").alias("is_header")
        header_status_df = parsed_df.groupBy("file_name").agg(has_header)
        lines_df = (
            union_all([parsed_df, header_status_df])
            .filter("NOT is_header")
            .orderBy("file_name", "place")
        )
        numbered_df = lines_df.select(
            monotonically_increasing_id(), "file_name", *SALES.columns
        )
        return materialize(
            numbered_df.toDF(*DELIVERED_SALES.columns), "delivered-lines"
        )


def _add_products(transaction: Transaction, products_df: DataFrame) -> None:
    null_violations = failed_rules(
        {"valor_ausente": any_column_matches(PRODUCTS.columns, "IS NULL")}
    )
    new_products_df = products_df.join(
        transaction.base.read(CATALOG), "produto_id", "left_anti"
    )
    run_concurrently(
        products_df.sparkSession,
        lambda: require_valid(products_df, null_violations, "produto_id", "products"),
        lambda: transaction.append(CATALOG, new_products_df),
    )
