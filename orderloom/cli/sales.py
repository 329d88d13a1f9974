"""Load delivered sales files, then extract and analyze the sales for a period."""

from __future__ import annotations

from argparse import ArgumentParser
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame

from orderloom.cli.request import Request
from orderloom.plans.sales import SalesPipeline
from orderloom.sales.lineage import DELIVERIES
from orderloom.sales.loading import read_delivery_files
from orderloom.sources.jdbc import Database
from orderloom.sources.parquet import read_table
from orderloom.sources.tables import PRODUCTS, SALES

STEPS = {
    "run": "Load, extract and analyse in turn.",
    "load": "Insert the new sales of every file that has no invalid line.",
    "refused": "Show the files that the last load refused.",
    "extract": "Write the completed sales of a period as CSV with a manifest.",
    "trace": "Load and extract, and show the digest of each delivery and what it supplied.",
    "extract-database": "The same, from the database named in the settings.",
    "analyze": "Verify the extract, then write its summaries and indicators.",
    "reconcile": "Compare the written report with what the stored tables yield now.",
}


def add_options(parser: ArgumentParser) -> None:
    """Add the command-line options for all steps."""
    parser.add_argument(
        "--store", required=True, help="folder for the tables and reports"
    )
    parser.add_argument("--products", help="the product catalog")
    parser.add_argument("--deliveries", help="a folder with one CSV file per delivery")
    parser.add_argument("--opening", help="sales that a new store starts from")
    parser.add_argument("--start", help="first day, as YYYY-MM-DD")
    parser.add_argument("--end", help="last day, as YYYY-MM-DD")


def run(context: Request) -> Any:
    """Run the requested step and return the result to display."""
    pipeline = SalesPipeline(context.location("store"))
    match context.options.step:
        case "run":
            return pipeline.run(context.period(), *_read_delivery_inputs(context))
        case "load":
            return asdict(pipeline.load(*_read_delivery_inputs(context)))
        case "refused":
            return pipeline.store.refused_files()
        case "extract":
            return pipeline.extract(context.period()).facts
        case "trace":
            period, (products_df, lines_df, initial_sales_df) = (
                context.period(),
                _read_delivery_inputs(context),
            )
            pipeline.load(products_df, lines_df, initial_sales_df)
            return read_table(pipeline.extract(period, lines_df).folder, DELIVERIES)
        case "extract-database":
            database = Database.from_settings(context.spark)
            return pipeline.report.extract_from_database(
                database, context.period()
            ).facts
        case "analyze":
            return pipeline.analyze()
        case "reconcile":
            return pipeline.report.reconcile(
                pipeline.store.sales(), pipeline.store.products()
            )


def _read_delivery_inputs(
    context: Request,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    return (
        context.rows("products", PRODUCTS),
        read_delivery_files(context.location("deliveries"), context.options.splittable),
        context.rows_if_given("opening", SALES),
    )
