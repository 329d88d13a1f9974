"""Predefined sales queries over a folder of Parquet tables, for the first quarter of 2026."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import AMOUNTS, COST, PROFIT, REVENUE, cents_to_decimal
from orderloom.operators.compare import DIFF_SUMMARY_SCHEMA
from orderloom.period import Period
from orderloom.plans.sales import SalesPipeline
from orderloom.runtime import empty_on_quality_error
from orderloom.sales import deliveries
from orderloom.sources.files import create_scratch_folder
from orderloom.sources.parquet import read_table
from orderloom.sources.tables import DELIVERED_SALES, PRODUCTS, SALES

QUARTER = Period(date(2026, 1, 1), date(2026, 3, 31))
BATCH_SIZE = 4

# Typical user-requested date ranges, including overlapping, future and reversed ones.
PERIOD_REQUESTS = [
    (date(2026, 1, 1), date(2026, 3, 31)),
    (date(2026, 1, 1), date(2026, 1, 31)),
    (date(2026, 2, 1), date(2026, 2, 28)),
    (date(2026, 1, 5), date(2026, 1, 15)),
    (date(2027, 1, 1), date(2027, 1, 31)),
    (date(2026, 3, 31), date(2026, 1, 1)),
]


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, inserted and skipped line counts for each delivered file."""
    lines_df = DELIVERED_SALES.read(spark, data_dir)
    stored_df = SALES.read(spark, data_dir)
    return deliveries.build_delivery_report(
        lines_df, stored_df, PRODUCTS.read(spark, data_dir)
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered lines that violate each constraint of the sales table."""
    lines_df = DELIVERED_SALES.read(spark, data_dir)
    products_df = PRODUCTS.read(spark, data_dir)
    return deliveries.audit_constraints(lines_df, products_df)


def orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered lines whose product is not in the catalog."""
    lines_df = DELIVERED_SALES.read(spark, data_dir)
    products_df = PRODUCTS.read(spark, data_dir)
    return deliveries.find_orphan_lines(lines_df, products_df)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's lines after the first, flagged as exact or conflicting duplicates."""
    return deliveries.find_duplicate_lines(DELIVERED_SALES.read(spark, data_dir))


def arrival_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether sale IDs are strictly increasing within each delivered file."""
    return deliveries.check_arrival_order(DELIVERED_SALES.read(spark, data_dir))


def reconcile_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored and delivered sales, reporting the lowest sale ID for each finding."""
    lines_df = DELIVERED_SALES.read(spark, data_dir)
    stored_df = SALES.read(spark, data_dir)
    return deliveries.reconcile_with_stored(lines_df, stored_df)
