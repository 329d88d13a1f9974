"""Run pipelines, streaming jobs and predefined queries from a shell or a scheduler.

Input paths ending in .csv are read as CSV with a header; all others are read as Parquet. A job that
raises an OrderloomError prints the error message and exits with status 1.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderloom.cli import changes, learning, publishing, query, sales, stream
from orderloom.cli.request import Request
from orderloom.errors import OrderloomError
from orderloom.session import build_session

# Each command module must define a one-line docstring, ``STEPS``, ``add_options`` and ``run``.
COMMANDS = {
    "sales": sales,
    "changes": changes,
    "learning": learning,
    "publishing": publishing,
    "stream": stream,
    "query": query,
}

MAX_DISPLAY_ROWS = 100


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each command."""
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    parser.add_argument(
        "--splittable",
        action="store_true",
        help="no CSV field holds a line break, so several tasks may read one file",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog="steps:\n"
            + "\n".join(
                f"  {step}\n      {help_text}"
                for step, help_text in command.STEPS.items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "step", choices=command.STEPS, metavar="STEP", help="see below"
        )
        command.add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    context = Request(build_session(local_cores=args.cores), args)
    try:
        result = COMMANDS[args.command].run(context)
    except OrderloomError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=2, ensure_ascii=False))
    return 0
