"""Run a corpus job over a folder of Parquet tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from orderloom.errors import OrderloomError
from orderloom.llm import queries
from orderloom.session import build_session

JOBS = {
    "main-texts": queries.main_texts,
    "url-verdicts": queries.url_verdicts,
    "repetition": queries.repetition_verdicts,
    "line-dedup": queries.line_dedup,
    "passage-dedup": queries.remaining_texts,
    "near-duplicates": queries.near_duplicates,
    "benchmark-leaks": queries.benchmark_leaks,
    "surrogates": queries.surrogate_texts,
    "chat-examples": queries.chat_examples,
    "sequences": queries.packed_sequences,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="python -m orderloom.llm",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(f"  {n}\n      {job.__doc__}" for n, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB", help="see below")
    parser.add_argument("--data", required=True, help="the folder of Parquet tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    args = parser.parse_args(argv)
    spark = build_session(local_cores=args.cores)
    try:
        JOBS[args.job](spark, args.data).write.parquet(args.output)
    except OrderloomError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0
