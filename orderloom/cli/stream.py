"""Stream Parquet files from an input directory, until caught up or on a trigger interval."""

from __future__ import annotations

from argparse import ArgumentParser

from orderloom.cli.request import Request
from orderloom.learning.stages import LearningStages
from orderloom.sources import tables
from orderloom.streaming.changelog import EventAlertStream, OrderStream
from orderloom.streaming.governance import AccessStream, BatchStream
from orderloom.streaming.learning import CleaningStream, ScoringStream
from orderloom.streaming.portions import Stream, read_file_stream
from orderloom.streaming.sales import SalesSummaryStream

STEPS = {
    "orders": "Keep facts and daily summary current from change events.",
    "event-alerts": "Count invalid change events per rule.",
    "sales": "Keep the figures per month and category current; needs --products.",
    "cleaning": "Keep the clean orders and the quarantine current from raw orders.",
    "scoring": "Score unlabelled orders; needs --model.",
    "batches": "Apply named order batches, each name once; needs --orders.",
    "access": "Count allowed and denied requests per day and role.",
}


def add_options(parser: ArgumentParser) -> None:
    """Add the command-line options for all steps."""
    parser.add_argument(
        "--store", required=True, help="folder for the checkpoint and the results"
    )
    parser.add_argument(
        "--inbox", required=True, help="the folder that files arrive in"
    )
    parser.add_argument(
        "--interval", help="keep running at this interval, such as '1 minute'"
    )
    parser.add_argument("--products", help="the product catalog")
    parser.add_argument("--model", help="the store of a trained model")
    parser.add_argument("--orders", help="the orders to start from")


def run(context: Request) -> None:
    """Start the requested streaming query and block until it terminates."""
    stream, input_table = _resolve_stream_and_input(context)
    input_df = read_file_stream(context.location("inbox"), input_table)
    stream.start(input_df, context.options.interval).awaitTermination()


def _resolve_stream_and_input(context: Request) -> tuple[Stream, tables.Table]:
    root = context.location("store")
    match context.options.step:
        case "orders":
            return OrderStream(root), tables.EVENTS
        case "event-alerts":
            return EventAlertStream(root), tables.EVENTS
        case "sales":
            return (
                SalesSummaryStream(root, context.rows("products", tables.PRODUCTS)),
                tables.SALES,
            )
        case "cleaning":
            return CleaningStream(root), tables.RAW_ORDERS
        case "scoring":
            model = LearningStages(context.location("model")).model()
            return ScoringStream(root, model), tables.NEW_ORDERS
        case "batches":
            return (
                BatchStream(root, context.rows("orders", tables.ORDERS)),
                tables.ORDER_BATCHES,
            )
        case "access":
            return AccessStream(root), tables.REQUESTS
