"""Predefined change log queries over a directory of Parquet tables."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderloom.changelog import diagnostics, extraction, facts, history, rules
from orderloom.changelog.destination import STORED_SUMMARY, DestinationSnapshot, upsert
from orderloom.changelog.export import export_report, read_exported_indicators
from orderloom.changelog.feeding import EventSource
from orderloom.changelog.loading import Loader, LoadOptions
from orderloom.errors import OrderloomError
from orderloom.operators.selection import column_extent
from orderloom.plans.changes import ChangePipeline
from orderloom.sources.commits import Store
from orderloom.sources.files import create_scratch_folder
from orderloom.sources.tables import EVENTS, ORDER_BATCHES, RUNS

BATCH_SIZE = 100
BACKFILL_RUNS = 3
SCHEDULED_RUNS = 5
HALF = Fraction(1, 2)

_POST_RUN_COLUMNS = [
    "checkpoint",
    "pedidos_no_destino",
    "pedidos_concluidos",
    "faturamento_centavos",
]


def event_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid event with all of its rule violations."""
    invalid_df = rules.filter_invalid_events(EVENTS.read(spark, data_dir))
    return invalid_df.select("event_seq", "pedido_id", "regras")


def extract_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch after a checkpoint at the log midpoint, with the remaining backlog."""
    events_df = EVENTS.read(spark, data_dir)
    min_seq, max_seq, event_count = column_extent(events_df, "event_seq")
    batch = extraction.get_next_batch(
        events_df, (min_seq + max_seq) // 2 if event_count else 0, BATCH_SIZE
    )
    backlog = batch.top - batch.last
    cursors = {"topo": batch.top, "checkpoint_novo": batch.last, "pendentes": backlog}
    return batch.events.withColumns(
        {name: lit(value).cast("bigint") for name, value in cursors.items()}
    )


def batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a backfill, returning the checkpoints, backlog and validation result of each batch."""
    return extraction.plan_batches(EVENTS.read(spark, data_dir), BATCH_SIZE)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log in three equal runs, excluding invalid events, and return the fact table."""
    events_df = EVENTS.read(spark, data_dir)
    loader = Loader(create_scratch_folder(spark, "order-facts"))
    quantiles = [
        Fraction(run_number, BACKFILL_RUNS) for run_number in range(1, BACKFILL_RUNS)
    ]
    for position in extraction.get_quantile_positions(events_df, *quantiles):
        loader.load(events_df, LoadOptions(up_to=position))
    loader.load(events_df)
    return loader.picture().facts()


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one fifth of the log per run in strict mode and return the run history."""
    events_df = EVENTS.read(spark, data_dir)
    loader = Loader(create_scratch_folder(spark, "scheduled-load"))
    options = LoadOptions(
        limit=max(math.ceil(events_df.count() / SCHEDULED_RUNS), 1), strict=True
    )
    runs = loader.load_repeatedly(
        lambda: events_df, options, SCHEDULED_RUNS + 1, until_idle=True
    )
    return loader.report(runs).select(
        "execucao",
        "status",
        "eventos_lidos",
        "pedidos_alterados",
        "checkpoint",
        "pendentes",
        "pedidos_no_destino",
        "faturamento_centavos",
    )


def restart_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: load half the log, fail a run before commit, restart and rerun."""

    def fail_before_commit(_pending: DestinationSnapshot) -> None:
        raise OrderloomError("called off between upsert and commit")

    events_df = EVENTS.read(spark, data_dir)
    root = create_scratch_folder(spark, "restart-drill")
    (midpoint,) = extraction.get_quantile_positions(events_df, HALF)
    initial_loader = Loader(root)
    restarted_loader = Loader(root)
    runs = [
        initial_loader.load(events_df, LoadOptions(up_to=midpoint)),
        initial_loader.try_load(
            events_df, LoadOptions(before_commit=fail_before_commit)
        ),
        restarted_loader.load(events_df),
        restarted_loader.load(events_df),
    ]
    return restarted_loader.report(runs).select(
        "execucao", "status", "pedidos_alterados", *_POST_RUN_COLUMNS
    )


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full log, export the destination, and return the exported indicators."""
    root = create_scratch_folder(spark, "order-report")
    loader = Loader(root / "destino")
    loader.load(EVENTS.read(spark, data_dir))
    return read_exported_indicators(
        export_report(loader.picture(), root / "relatorios")
    )


def reconcile_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log in two runs, then count fact and summary mismatches against a full rebuild."""
    events_df = EVENTS.read(spark, data_dir)
    loader = Loader(create_scratch_folder(spark, "reconciled-load"))
    loader.load(events_df, LoadOptions(limit=events_df.count() // 2 + 1))
    loader.load(events_df)
    return loader.picture().reconcile(events_df)


def source_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the named batches into a stored copy of the log and return the appended events."""
    source = EventSource(create_scratch_folder(spark, "event-source"))
    source.initialize(EVENTS.read(spark, data_dir))
    return source.feed(ORDER_BATCHES.read(spark, data_dir))


def feed_and_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on three pipeline runs: initial load, batch ingestion and replay of the same batches."""
    pipeline = ChangePipeline(create_scratch_folder(spark, "change-flow"))
    batches_df = ORDER_BATCHES.read(spark, data_dir)
    runs = [
        pipeline.run(opening_log=EVENTS.read(spark, data_dir)),
        pipeline.run(batches=batches_df),
        pipeline.run(batches=batches_df),
    ]
    report_df = pipeline.loader.report(runs)
    return report_df.select(
        "execucao", "eventos_lidos", "pedidos_alterados", *_POST_RUN_COLUMNS
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily summary from the full log, write it in one transaction, and return it."""
    valid_df = rules.filter_valid_events(EVENTS.read(spark, data_dir))
    orders_df = facts.get_current_orders(valid_df.drop("alterado_em"))
    with Store(
        create_scratch_folder(spark, "daily-summary")
    ).transaction() as transaction:
        summary = transaction.replace(
            STORED_SUMMARY, facts.build_daily_summary(orders_df)
        )
    return summary.rows


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log in two halves and return the per-order changes from the second half."""
    events_df = EVENTS.read(spark, data_dir)
    (midpoint,) = extraction.get_quantile_positions(events_df, HALF)
    in_first_half = col("event_seq") <= midpoint
    store = Store(create_scratch_folder(spark, "order-upsert"))
    for batch_df in (events_df.filter(in_first_half), events_df.filter(~in_first_half)):
        with store.transaction() as transaction:
            changes = upsert(
                transaction,
                facts.get_current_orders(rules.filter_valid_events(batch_df)),
            )
    return facts.build_change_report(changes.rows)


def summary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows changed by the second half of the log, including removed groups."""
    events_df = EVENTS.read(spark, data_dir)
    (midpoint,) = extraction.get_quantile_positions(events_df, HALF)
    return facts.diff_summary_since(rules.filter_valid_events(events_df), midpoint)


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving orders, whose business date precedes one already seen in the log."""
    return diagnostics.find_late_orders(EVENTS.read(spark, data_dir))


def clock_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose change timestamps are out of order relative to the event sequence."""
    return diagnostics.find_out_of_order_timestamps(EVENTS.read(spark, data_dir))


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct order count, per business month and overall."""
    return diagnostics.estimate_distinct_orders(EVENTS.read(spark, data_dir))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent load runs."""
    return history.get_recent_runs(RUNS.read(spark, data_dir))


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run counts, retries, volume and duration by day and status."""
    return history.summarize_run_health(RUNS.read(spark, data_dir))
