"""Destination tables maintained by batch and streaming loads of the change log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from orderloom.changelog import facts
from orderloom.changelog.evidence import RunArtifacts
from orderloom.changelog.rules import filter_valid_events
from orderloom.functions.money import AMOUNT_TYPES, AMOUNTS, sum_columns
from orderloom.operators.compare import summarize_diff
from orderloom.operators.dedup import filter_new_keys, filter_upsert_rows
from orderloom.runtime import run_concurrently
from orderloom.sources.commits import Snapshot, StoredTable, Transaction
from orderloom.sources.parquet import WriteResult
from orderloom.sources.tables import EVENTS, Table

_PREVIOUS_FACT = Table(
    "antes", {c: facts.FACTS.types[c] for c in ["event_seq", *facts.COUNTED_COLUMNS]}
)

# Each part holds the facts changed by one run, along with their before images.
STORED_FACTS = StoredTable(
    facts.FACTS.name,
    {
        **facts.FACTS.types,
        "eventos": "bigint",
        "antes": f"struct<{_PREVIOUS_FACT.ddl}>",
    },
    key="pedido_id",
    clustered_by="pedido_id",
    compact=True,
)
STORED_SUMMARY = StoredTable(facts.SUMMARY.name, facts.SUMMARY.types)
REJECTED_EVENTS = StoredTable(
    "eventos_rejeitados", {**EVENTS.types, "regras": "string"}
)

TOTALS = Table(
    "totais",
    {
        "checkpoint": "bigint",
        "pedidos_no_destino": "bigint",
        "pedidos_concluidos": "bigint",
        **AMOUNT_TYPES,
    },
)


@dataclass(frozen=True)
class DestinationSnapshot:
    """A consistent view of the destination's facts, summary and checkpoint as of one commit."""

    snapshot: Snapshot

    @property
    def totals(self) -> dict[str, int]:
        """The checkpoint, the total order count, and the count and amounts of completed orders."""
        return self.snapshot.state.get(TOTALS.name, dict.fromkeys(TOTALS.columns, 0))

    @property
    def checkpoint(self) -> int:
        """The highest ``event_seq`` loaded so far, or 0 if nothing has been loaded."""
        return self.totals["checkpoint"]

    def facts(self) -> DataFrame:
        """Return the current state of every order, regardless of status."""
        return self.snapshot.read(STORED_FACTS).select(facts.FACTS.columns)

    def facts_in_order(self) -> DataFrame:
        """Return ``facts`` sorted by order ID."""
        return self.snapshot.read_in_order(
            STORED_FACTS, *facts.FACTS.without("pedido_id").columns
        )

    def summary(self) -> DataFrame:
        """Return the summary of completed orders by business day and category."""
        return self.snapshot.read(STORED_SUMMARY)

    def rejected_events(self) -> DataFrame:
        """Return the deduplicated quarantined events with their rule violations."""
        return self.snapshot.read(REJECTED_EVENTS)

    def reconcile(self, log: DataFrame) -> DataFrame:
        """Compare the incrementally maintained facts and summary against a full recomputation."""
        loaded_events = filter_valid_events(
            log.filter(col("event_seq") <= self.checkpoint)
        )
        expected_facts = facts.get_current_orders(loaded_events).select(
            facts.FACTS.columns
        )
        expected_summary = facts.build_daily_summary(self.facts())
        return summarize_diff(
            STORED_FACTS.name, expected_facts, self.facts(), ["pedido_id"]
        ).unionByName(
            summarize_diff(
                STORED_SUMMARY.name, expected_summary, self.summary(), facts.SUMMARY_KEY
            )
        )


def apply_events(transaction: Transaction, artifacts: RunArtifacts) -> int:
    """Upsert a run's orders, quarantine its invalid events, and return the changed order count."""

    def upsert_valid_orders() -> int:
        orders = artifacts.transformed
        return (
            upsert(transaction, orders.rows, orders.count).count if orders.count else 0
        )

    def quarantine_invalid_events() -> None:
        if artifacts.rejected:
            invalid = artifacts.extracted.rows.filter("regras != ''").distinct()
            quarantined = transaction.base.read(REJECTED_EVENTS)
            transaction.append(
                REJECTED_EVENTS, filter_new_keys(invalid, quarantined, "event_seq")
            )

    changed_count, _ = run_concurrently(
        artifacts.folder.spark, upsert_valid_orders, quarantine_invalid_events
    )
    return changed_count


def upsert(
    transaction: Transaction, orders: DataFrame, expected_rows: int = 0
) -> WriteResult:
    """Merge ``facts.get_current_orders`` output into facts, summary and totals; return the changes.

    A stored fact is replaced only by a strictly higher ``event_seq``, so duplicate and out-of-order
    events are safe. Only changed facts are written, and only files containing the incoming orders
    are read. ``expected_rows`` is the row count of ``orders``, if known.
    """
    base = DestinationSnapshot(transaction.base)
    existing_facts = base.snapshot.read_for(
        STORED_FACTS, orders, *_PREVIOUS_FACT.columns
    )
    upsert_rows = filter_upsert_rows(orders, existing_facts, "pedido_id", "event_seq")
    changes = transaction.append(
        STORED_FACTS,
        upsert_rows,
        expr("count_if(antes IS NULL) AS inserted"),
        expr("max(event_seq) AS newest"),
        expected_rows=expected_rows,
    )
    if changes.count:
        new_summary = facts.apply_summary_changes(base.summary(), changes.rows)
        summary_totals = transaction.replace(
            STORED_SUMMARY, new_summary, *sum_columns("pedidos", *AMOUNTS)
        ).metrics
        transaction.state[TOTALS.name] = {
            "checkpoint": max(base.checkpoint, changes.metrics["newest"]),
            "pedidos_no_destino": base.totals["pedidos_no_destino"]
            + changes.metrics["inserted"],
            "pedidos_concluidos": summary_totals["pedidos"],
            **{amount: summary_totals[amount] for amount in AMOUNTS},
        }
    return changes
