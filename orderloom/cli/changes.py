"""Ingest and load change events, once or on a schedule, and report on the destination."""

from __future__ import annotations

from argparse import ArgumentParser
from typing import Any

from pyspark.sql import DataFrame

from orderloom.changelog.history import FAILED, get_recent_runs, summarize_run_health
from orderloom.changelog.loading import LoadOptions
from orderloom.cli.request import Request
from orderloom.errors import OrderloomError
from orderloom.plans.changes import ChangePipeline
from orderloom.sources.tables import EVENTS, ORDER_BATCHES

STEPS = {
    "run": "Feed batches into the stored source, load what is new, and export a report.",
    "schedule": "Load repeatedly; a refused run ends the schedule.",
    "export": "Export facts, daily summary and indicators with a manifest.",
    "reconcile": "Compare facts and summary with a full recomputation from the log.",
    "recheck": "Show for each run whether the rows that it read and made are still unchanged.",
    "history": "Show the most recent runs.",
    "health": "Summarize all runs by day and status.",
}


def add_options(parser: ArgumentParser) -> None:
    """Add the command-line options for all steps."""
    parser.add_argument(
        "--store", required=True, help="folder for source, destination and exports"
    )
    parser.add_argument(
        "--opening", help="run: the log that a new stored source starts from"
    )
    parser.add_argument("--batches", help="run: named batches to feed before loading")
    parser.add_argument(
        "--log", help="schedule, reconcile: a log other than the stored source"
    )
    parser.add_argument("--limit", type=int, help="most events to read in a run")
    parser.add_argument("--up-to", type=int, help="last position to read")
    parser.add_argument(
        "--replay-from", type=int, help="read again beyond this position"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail a run on one invalid event"
    )
    parser.add_argument(
        "--attempts", type=int, default=3, help="tries if another run is faster"
    )
    parser.add_argument("--repetitions", type=int, default=1, help="runs of a schedule")
    parser.add_argument(
        "--interval", type=float, default=0, help="seconds between those runs"
    )
    parser.add_argument(
        "--until-idle", action="store_true", help="stop when nothing is new"
    )


def run(context: Request) -> Any:
    """Run the requested step and return the result to display."""
    pipeline = ChangePipeline(context.location("store"))
    args = context.options
    load_options = LoadOptions(
        args.limit, args.up_to, args.replay_from, args.strict, args.attempts
    )

    def read_events() -> DataFrame:
        return context.rows("log", EVENTS) if args.log else pipeline.source.events()

    match args.step:
        case "run":
            initial_events_df = context.rows_if_given("opening", EVENTS)
            batches_df = context.rows_if_given("batches", ORDER_BATCHES)
            return pipeline.loader.report(
                [pipeline.run(initial_events_df, batches_df, load_options)]
            )
        case "schedule":
            runs = pipeline.loader.load_repeatedly(
                read_events,
                load_options,
                args.repetitions,
                args.interval,
                args.until_idle,
            )
            if runs[-1].status == FAILED:
                raise OrderloomError(runs[-1].erro)
            return pipeline.loader.report(runs).orderBy("execucao")
        case "export":
            return pipeline.export().path
        case "reconcile":
            return pipeline.loader.picture().reconcile(read_events())
        case "recheck":
            return pipeline.loader.recheck().orderBy("pasta")
        case "history":
            return get_recent_runs(pipeline.loader.history.runs())
        case "health":
            return summarize_run_health(pipeline.loader.history.runs())
