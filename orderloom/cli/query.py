"""Run a predefined query over a directory of Parquet tables."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser

from pyspark.sql import DataFrame

from orderloom.changelog import queries as changelog
from orderloom.cli.request import Request
from orderloom.governance import queries as governance
from orderloom.learning import queries as learning
from orderloom.sales import queries as sales

_AREAS = {
    "sales": sales,
    "changelog": changelog,
    "learning": learning,
    "governance": governance,
}

# Register every public function defined in these modules as a query.
_QUERIES = {
    f"{area}.{name}": query_fn
    for area, module in _AREAS.items()
    for name, query_fn in inspect.getmembers(module, inspect.isfunction)
    if query_fn.__module__ == module.__name__ and not name.startswith("_")
}

STEPS = {name: query_fn.__doc__ for name, query_fn in _QUERIES.items()}


def add_options(parser: ArgumentParser) -> None:
    """Add the command-line options for all queries."""
    parser.add_argument("--data", required=True, help="the folder of Parquet tables")
    parser.add_argument(
        "--output", help="write the result as Parquet instead of showing its start"
    )


def run(context: Request) -> DataFrame | None:
    """Run the requested query and return its result, or write it to ``--output`` if set."""
    args = context.options
    result_df = _QUERIES[args.step](context.spark, args.data)
    return result_df.write.parquet(args.output) if args.output else result_df
