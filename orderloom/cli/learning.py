"""Run all incomplete or stale stages of the delay model pipeline, or rerun a single stage."""

from __future__ import annotations

from argparse import ArgumentParser
from typing import Any

from orderloom.cli.request import Request
from orderloom.learning import stages
from orderloom.plans.learning import LearningPipeline
from orderloom.sources.tables import NEW_ORDERS, RAW_ORDERS

STEPS = {
    "run": "Run every stage that is unfinished or built on other input, and report.",
    stages.INGESTION: "Store the raw orders as a new snapshot.",
    stages.PREPROCESSING: "Clean and split the snapshot, and write the feature matrices.",
    stages.TRAINING: "Fit the model and the baseline, and measure both on validation.",
    stages.EVALUATION: "Measure the saved model on the held-out test period.",
    stages.SCORING: "Score unlabelled orders with the saved model.",
}


def add_options(parser: ArgumentParser) -> None:
    """Add the command-line options for all steps."""
    parser.add_argument(
        "--store", required=True, help="folder for the outputs of all stages"
    )
    parser.add_argument(
        "--raw", help="the labelled order history; a changed one is ingested anew"
    )
    parser.add_argument("--new", help="unlabelled orders; changed ones are scored anew")


def run(context: Request) -> Any:
    """Run the requested step and return the result to display."""
    pipeline = LearningPipeline(
        context.location("store"),
        context.rows_if_given("raw", RAW_ORDERS),
        context.rows_if_given("new", NEW_ORDERS),
        context.location("raw") if context.options.raw else None,
    )
    step = context.options.step
    return pipeline.run() if step == "run" else pipeline.run_stage(step).facts
