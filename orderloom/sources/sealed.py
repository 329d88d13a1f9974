"""Encrypt and decrypt entire tables as compressed blocks.

Ciphertext does not compress, and initializing a cipher costs more than encrypting a row. Copies
that are only read in full are therefore compressed first, then encrypted a few thousand rows at a
time, which keeps them about as small as the source. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.functions.crypto import SecretKey
from orderloom.operators.compare import LANE_SUMS, make_lane_sum_function
from orderloom.sources.tables import Table

BLOCKS = Table("blocos", {"linhas": "bigint", "bloco": "binary"})


def encrypt_rows(
    df: DataFrame, key: SecretKey, digest: Column | None = None
) -> DataFrame:
    """Encrypt each Arrow batch into one row holding its row count and authenticated ciphertext.

    If a per-row hex ``digest`` is given, add each block's lane sums (``somas``) for ``lane_totals``.
    """
    columns = df.columns
    has_digest = digest is not None
    sum_lanes = make_lane_sum_function()

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ipc_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            payload = batch.select(columns)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, payload.schema, options=ipc_options) as writer:
                writer.write_batch(payload)
            block = {"linhas": [len(batch)], "bloco": [sink.getvalue().to_pybytes()]}
            if has_digest:
                block["somas"] = sum_lanes(batch["_digest"])
            yield pa.record_batch(block)

    schema = BLOCKS.ddl
    if has_digest:
        df = df.withColumn("_digest", digest)
        schema = f"{schema}, somas {LANE_SUMS}"
    return df.mapInArrow(serialize_batches, schema).withColumn(
        "bloco", key.encrypt(col("bloco"))
    )


def can_decrypt(blocks_df: DataFrame, key: SecretKey) -> bool:
    """Return whether every block is unmodified and was encrypted with ``key``."""
    return not blocks_df.filter(key.try_decrypt(col("bloco")).isNull()).count()


def decrypt_blocks(blocks_df: DataFrame, key: SecretKey, table: Table) -> DataFrame:
    """Decrypt the output of ``encrypt_rows``. A wrong key or modified block fails the job."""

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["bloco"]:
                yield from pa.ipc.open_stream(block.as_py())

    return blocks_df.select(key.decrypt(col("bloco")).alias("bloco")).mapInArrow(
        deserialize_batches, table.ddl
    )
