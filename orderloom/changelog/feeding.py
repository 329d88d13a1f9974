"""Source-side ingestion: named batches update the current orders and append to the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from orderloom.operators.dedup import latest_per_key
from orderloom.operators.ordered import count_before, with_running_aggregates
from orderloom.operators.rules import any_column_matches
from orderloom.runtime import run_concurrently, create_literal_df
from orderloom.sources.batches import APPLIED_BATCHES, claim_new_batches
from orderloom.sources.commits import Store, StoredTable, Transaction
from orderloom.sources.files import Location
from orderloom.sources.parquet import WriteResult
from orderloom.sources.tables import EVENTS, ORDER_BATCHES

LOG = StoredTable(
    EVENTS.name, {"event_seq": "bigint", "lote": "string", **EVENTS.types}, compact=True
)
CURRENT_ORDERS = StoredTable(
    "pedidos_atuais",
    EVENTS.types,
    key="pedido_id",
    clustered_by="pedido_id",
    read_whole=True,
    compact=True,
)
INCOMPLETE_ROWS = StoredTable("linhas_incompletas", ORDER_BATCHES.types)


class EventSource:
    """An append-only change log and the current order state derived from it."""

    def __init__(self, root: Location) -> None:
        self._store = Store(root)

    def initialize(self, events: DataFrame) -> None:
        """Bootstrap the source from an existing log. Does nothing if it already has commits."""
        EVENTS.require_columns(events.columns)
        base = self._store.snapshot()
        if not base.number:
            with self._store.transaction(base) as transaction:
                run_concurrently(
                    events.sparkSession,
                    lambda: _append_to_log(
                        transaction, events.withColumn("lote", lit(None))
                    ),
                    lambda: _update_orders(transaction, events),
                )

    def feed(self, batches: DataFrame) -> DataFrame:
        """Ingest batches that have not been applied yet and return the resulting events.

        Positions are assigned consecutively in arrival order. Rows with a null in a required column
        are quarantined. Events, orders and batch names are committed atomically.
        """
        ORDER_BATCHES.require_columns(batches.columns)
        with self._store.transaction() as transaction:
            new_rows = claim_new_batches(transaction, batches)
            if new_rows is None:
                return create_literal_df(batches.sparkSession, LOG.ddl)
            after_images = new_rows.withColumn(
                "custo_centavos", col("custo_unitario_centavos")
            )
            has_nulls = expr(any_column_matches(EVENTS.columns[1:], "IS NULL"))
            complete_rows = with_running_aggregates(
                after_images.filter(~has_nulls), "linha", earlier=count_before()
            )
            position = col("earlier") + transaction.state.get("topo", 0) + 1
            appended, _ = run_concurrently(
                batches.sparkSession,
                lambda: _append_to_log(
                    transaction, complete_rows.withColumn("event_seq", position)
                ),
                lambda: transaction.append(
                    INCOMPLETE_ROWS, after_images.filter(has_nulls)
                ),
            )
            _update_orders(transaction, appended.rows)
        return appended.rows

    def events(self) -> DataFrame:
        """Return the full change log."""
        return self._store.snapshot().read(LOG).select(EVENTS.columns)

    def orders(self) -> DataFrame:
        """Return the latest event for each order."""
        return self._store.snapshot().read(CURRENT_ORDERS)

    def applied_batches(self) -> DataFrame:
        """Return the name and accepted delivery of each applied batch."""
        return self._store.snapshot().read(APPLIED_BATCHES)

    def incomplete_rows(self) -> DataFrame:
        """Return the batch rows quarantined for missing required values."""
        return self._store.snapshot().read(INCOMPLETE_ROWS)


def _append_to_log(transaction: Transaction, events: DataFrame) -> WriteResult:
    appended = transaction.append(LOG, events, F.max("event_seq").alias("topo"))
    if appended.count:
        transaction.state["topo"] = appended.metrics["topo"]
    return appended


def _update_orders(transaction: Transaction, events: DataFrame) -> None:
    transaction.append(CURRENT_ORDERS, latest_per_key(events, "pedido_id", "event_seq"))
