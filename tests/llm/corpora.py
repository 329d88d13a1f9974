"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

Document = tuple[int | None, str | None]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    key row rank signals kept lines covered shard fingerprint start length offset hash cell example
    edits n_removed host path rule _salt _count dotted.name
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random words with no repeated phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(num_words)
    )


def edge_case_documents() -> list[Document]:
    """Return rows with nulls, blanks, unusual whitespace, a long text, and duplicate rows and IDs."""
    shared = "\n".join(generate_text(900 + line, 20) for line in range(4))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "Solo"),
        (
            5,
            "\N{NO-BREAK SPACE}École  ÉCOLE\x1c\0 \N{GRINNING FACE}\N{EM SPACE}x\r\nx\n\n",
        ),
        (6, shared),
        (6, shared),
        (6, generate_text(901, 70)),
        (-7, f"{generate_text(902, 30_000)}\n{shared}"),
        (2**62, f"{shared}\n{generate_text(903, 60)}"),
        (None, f"{generate_text(904, 55)}\n{shared}"),
        (None, generate_text(904, 55)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with extra columns that test for name collisions."""
    return with_conflicting_columns(
        make_df(spark, rows, doc_id="bigint", text="string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMNS])


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, optionally selecting only ``columns``."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def passthrough_multiset(rows: Iterable[Document]) -> Counter:
    """Return the expected ``row_multiset`` for ``documents`` rows with all columns preserved."""
    return Counter((*row, *["theirs"] * len(CONFLICTING_COLUMNS)) for row in rows)


def sample(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
