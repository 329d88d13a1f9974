"""Exactly-once processing of named batches, even when a batch is redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import lookup_join
from orderloom.sources.commits import StoredTable, Transaction

APPLIED_BATCHES = StoredTable(
    "lotes_aplicados", {"lote": "string", "entrega": "bigint"}
)


def filter_by_deliveries(batches_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return the batch rows that match the given (batch name, delivery number) pairs."""
    return lookup_join(
        batches_df, deliveries_df, ["lote", "entrega"], "left_semi", ["linha"]
    )


def claim_new_batches(
    transaction: Transaction, batches_df: DataFrame
) -> DataFrame | None:
    """Mark new batches as applied and return their rows, or None if there are no new batches.

    Only the lowest-numbered delivery of each batch is used. Batch names commit atomically with the
    caller's writes in the same transaction, so an interrupted run leaves its batches unclaimed.
    """
    first_deliveries_df = batches_df.groupBy("lote").agg(
        F.min("entrega").alias("entrega")
    )
    new_batches_df = first_deliveries_df.join(
        transaction.base.read(APPLIED_BATCHES), "lote", "left_anti"
    )
    claimed = transaction.append(APPLIED_BATCHES, new_batches_df)
    return filter_by_deliveries(batches_df, claimed.rows) if claimed.count else None
