"""Round-trip checks that training examples contain exactly their source conversations."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, expr, length, lit, transform, when
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.llm.chat import ChatTemplate
from orderloom.llm.workers import ship_package

_DIGESTS = """struct<
    n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string,
    formatted_chars: bigint, n_examples: bigint
>"""
_ROWS_PER_BATCH = 256

_Rows = Iterator[dict]


def compute_conversation_digests(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and trainable text.

    Turns are parsed from the last example, and trainable text is extracted from every example.
    Examples may be in any order. A single-part conversation whose examples are contiguous and in
    order, as generated, is hashed within its partition. Any other is shuffled to a single task,
    since SHA-256 is sequential, and streamed one part at a time.
    """
    ship_package(examples_df.sparkSession)
    trainable_text = expr(
        "substring(text, int(loss_start) + 1, int(loss_end - loss_start))"
    )
    turns = when(col("is_last"), template.parse(col("text"))).otherwise(array())
    lines = transform(
        turns, lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    parsed_df = examples_df.select(
        *("conv_id", "example", "is_last", "part", "parts"),
        lines.alias("turns"),
        template.unescape(trainable_text).alias("loss"),
        length("text").alias("chars"),
        lit(None).cast(_DIGESTS).alias("digests"),
    )
    shuffled_df = (
        _map_conversations(parsed_df, _digest_if_complete)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "example", "part")
    )
    return _map_conversations(shuffled_df, _digest_if_missing).select(
        "conv_id", "digests.*"
    )


def _map_conversations(
    df: DataFrame, func: Callable[[dict, _Rows], _Rows]
) -> DataFrame:
    """Apply ``func(first, rest)`` to each group of consecutive rows with the same ``conv_id``."""
    schema = df.schema.toNullable()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            func(next(group), group)
            for _, group in groupby(rows, itemgetter("conv_id"))
        )
        for batch_rows in batched(chain.from_iterable(results), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch_rows, to_arrow_schema(schema))

    return df.mapInArrow(process_batches, schema)


def _digest_if_complete(first: dict, rest: _Rows) -> _Rows:
    if first["parts"] > 1:
        return chain([first], rest)
    rows = [first, *rest]
    is_ordered = [row["example"] for row in rows] == list(range(len(rows)))
    return iter(
        [_build_digest_row(first["conv_id"], rows)]
        if is_ordered and rows[-1]["is_last"]
        else rows
    )


def _digest_if_missing(first: dict, rest: _Rows) -> _Rows:
    yield (
        first
        if first["digests"]
        else _build_digest_row(first["conv_id"], chain([first], rest))
    )


def _build_digest_row(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_examples = 0
    for part in parts:
        turns_hash.update("".join(part["turns"]).encode())
        n_turns += len(part["turns"])
        formatted_chars += part["chars"]
        if part["loss"] is not None:
            loss_hash.update(part["loss"].encode())
            loss_chars += len(part["loss"])
            n_examples += 1
    digests = {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_examples": n_examples,
    }
    return {"conv_id": conv_id, "digests": digests}
