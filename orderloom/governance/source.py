"""Governed source orders, updated by named batches that are each applied exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.operators.dedup import latest_per_key, filter_upsert_rows
from orderloom.sources.batches import APPLIED_BATCHES, claim_new_batches
from orderloom.sources.commits import Store, StoredTable, Transaction
from orderloom.sources.files import Location
from orderloom.sources.tables import ORDER_BATCHES, ORDERS

STORED_ORDERS = StoredTable(
    ORDERS.name,
    {**ORDERS.types, "lote": "string", "linha": "bigint"},
    key="pedido_id",
    clustered_by="pedido_id",
)


def load_initial_orders(transaction: Transaction, orders: DataFrame) -> None:
    """Write the initial orders, before any batch is applied."""
    ORDERS.require_columns(orders.columns)
    rows = orders.selectExpr("*", "NULL AS lote", "NULL AS linha")
    transaction.replace(STORED_ORDERS, rows, expected_rows=orders.count())


def apply_batches(transaction: Transaction, batches: DataFrame) -> int:
    """Upsert rows from unapplied batches and return the number of changed orders.

    Each row replaces the entire order without validation, using last-write-wins by arrival order.
    """
    ORDER_BATCHES.require_columns(batches.columns)
    new_rows = claim_new_batches(transaction, batches)
    if new_rows is None:
        return 0
    existing_rows = transaction.base.read_for(STORED_ORDERS, new_rows, "linha")
    latest_rows = latest_per_key(
        new_rows.select(STORED_ORDERS.columns), "pedido_id", "linha"
    )
    upserts = filter_upsert_rows(
        latest_rows, existing_rows.filter("linha IS NOT NULL"), "pedido_id", "linha"
    )
    return transaction.append(STORED_ORDERS, upserts).count


class OrderSource:
    """A store that commits orders and applied batch names atomically."""

    def __init__(self, root: Location) -> None:
        self._store = Store(root)

    def initialize(self, orders: DataFrame) -> None:
        """Load the initial orders. No-op if the store already has commits."""
        snapshot = self._store.snapshot()
        if not snapshot.number:
            with self._store.transaction(snapshot) as transaction:
                load_initial_orders(transaction, orders)

    def apply(self, batches: DataFrame) -> int:
        """Apply pending batches and return the number of changed orders."""
        with self._store.transaction() as transaction:
            return apply_batches(transaction, batches)

    def orders(self) -> DataFrame:
        """Return the current orders; ``lote`` is the batch that last wrote each one, if any."""
        return self._store.snapshot().read(STORED_ORDERS).drop("linha")

    def applied_batches(self) -> DataFrame:
        """Return the name and accepted delivery of each applied batch."""
        return self._store.snapshot().read(APPLIED_BATCHES)
