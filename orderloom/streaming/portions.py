"""Structured Streaming jobs that apply each micro-batch to a store atomically and exactly once.

None of the streams uses a watermark, so late rows are never dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.errors import IntegrityError
from orderloom.sources.commits import Store, StoredTable, Transaction
from orderloom.sources.files import Location
from orderloom.sources.tables import Table


def read_file_stream(
    input_dir: Location, table: Table, per_portion: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` using the table's declared schema."""
    reader = input_dir.spark.readStream.schema(table.ddl).option(
        "recursiveFileLookup", True
    )
    if per_portion is not None:
        reader.option("maxFilesPerTrigger", per_portion)
    return reader.parquet(input_dir.path)


class Stream(ABC):
    """A streaming job that stores its checkpoint and output tables under ``root``."""

    def __init__(self, root: Location) -> None:
        self.root = root
        self.store = Store(root)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` (``availableNow`` if unset)."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self.commit_portion).trigger(
            **trigger
        )
        return writer.start(checkpointLocation=(self.root / "checkpoint").path)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def commit_portion(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch and record its batch ID in a single atomic commit.

        Spark replays the last batch if it stopped between this commit and its own checkpoint,
        so that batch is skipped. An older ID means the checkpoint does not belong to this store.
        """
        snapshot = self.store.snapshot()
        last_batch_id = snapshot.state.get("porcao", -1)
        if batch_id < last_batch_id:
            raise IntegrityError(
                f"the checkpoint is at portion {batch_id}, but the store at {last_batch_id}"
            )
        if batch_id > last_batch_id:
            with self.store.transaction(snapshot) as transaction:
                self._apply(transaction, batch_df)
                transaction.state["porcao"] = batch_id

    @abstractmethod
    def _apply(self, transaction: Transaction, batch_df: DataFrame) -> None:
        """Write one micro-batch's changes to the transaction."""


class AggregateStream(Stream):
    """A running aggregate that merges each micro-batch into the stored result, its only state."""

    table: ClassVar[StoredTable]

    def result(self) -> DataFrame:
        """Return the aggregate over all data processed so far."""
        return self.store.snapshot().read(self.table)

    def _apply(self, transaction: Transaction, batch_df: DataFrame) -> None:
        partials_df = self.table.conform(self._aggregate(batch_df))
        transaction.replace(
            self.table,
            self._merge(partials_df.union(transaction.base.read(self.table))),
        )

    @abstractmethod
    def _aggregate(self, batch_df: DataFrame) -> DataFrame:
        """Return a micro-batch's partial aggregates as table rows, possibly several per group."""

    @abstractmethod
    def _merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per group."""
