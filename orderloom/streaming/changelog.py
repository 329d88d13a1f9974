"""Streaming jobs for the change log. Events may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.changelog import rules
from orderloom.changelog.destination import DestinationSnapshot, apply_events
from orderloom.changelog.evidence import RunArtifacts
from orderloom.runtime import repartition_small_input
from orderloom.sources.commits import StoredTable, Transaction
from orderloom.streaming.portions import AggregateStream, Stream


class OrderStream(Stream):
    """Maintains the fact table and daily summary using the same upsert as the batch load.

    Older events never overwrite newer ones, a cancellation removes the order from its day's totals,
    and invalid events are written to a separate table.
    """

    def picture(self) -> DestinationSnapshot:
        """Return a snapshot of facts, summary and rejected events as of the latest micro-batch."""
        return DestinationSnapshot(self.store.snapshot())

    def _apply(self, transaction: Transaction, batch_df: DataFrame) -> None:
        apply_events(
            transaction,
            RunArtifacts.write(
                transaction, repartition_small_input(batch_df, "event_seq")
            ),
        )


class EventAlertStream(AggregateStream):
    """Maintains running counts of invalid events per rule. Invalid events never fail the stream."""

    table = StoredTable(
        "alertas_por_regra",
        {
            "regra": "string",
            "eventos": "bigint",
            "primeira_seq": "bigint",
            "ultima_seq": "bigint",
        },
    )

    def _aggregate(self, batch_df: DataFrame) -> DataFrame:
        return rules.summarize_rule_violations(batch_df)

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("regra").agg(
            F.sum("eventos").alias("eventos"),
            F.min("primeira_seq").alias("primeira_seq"),
            F.max("ultima_seq").alias("ultima_seq"),
        )
