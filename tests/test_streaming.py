"""Tests that streams match batch results regardless of micro-batching, restarts or replays."""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime

import pytest

from orderloom.changelog import facts
from orderloom.errors import IntegrityError
from orderloom.learning import cleaning
from orderloom.learning.features import (
    NUMERIC_FEATURES,
    FeatureTransformer,
    NumericFeatureStats,
)
from orderloom.learning.model import CATEGORY_WEIGHTS, DelayModel
from orderloom.sources import tables
from orderloom.streaming.changelog import EventAlertStream, OrderStream
from orderloom.streaming.governance import AccessStream, BatchStream
from orderloom.streaming.learning import CleaningStream, ScoringStream
from orderloom.streaming.portions import read_file_stream
from orderloom.streaming.sales import SalesSummaryStream
from tests import samples
from tests.samples import make_batch_row, make_event, order, make_raw_order, make_sale
from tests.support import list_files, make_table_df, collect_sorted


@pytest.fixture
def deliver(spark, folder):
    """Return a helper that writes a micro-batch and processes it twice.

    The replay simulates a restart after stopping just before the checkpoint commit.
    """

    def process_and_replay(stream, table, rows):
        input_folder = folder / "inbox"
        make_table_df(spark, table, rows).write.parquet(
            (input_folder / uuid.uuid4().hex).path
        )
        stream.catch_up(read_file_stream(input_folder, table))
        commit_file = list_files(stream.root / "checkpoint" / "commits")[-1]
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        commit_file.unlink()
        stream.catch_up(read_file_stream(input_folder, table))

    return process_and_replay


def test_out_of_order_event_does_not_overwrite_newer_state(spark, folder, deliver):
    stream = OrderStream(folder / "stream")
    invalid_event = make_event(12, 1, status="lost")
    deliver(stream, tables.EVENTS, samples.FIRST_EVENTS[3:])
    deliver(stream, tables.EVENTS, [*samples.LATER_EVENTS, invalid_event])
    deliver(
        stream, tables.EVENTS, [*samples.FIRST_EVENTS, invalid_event, invalid_event]
    )
    expected_df = facts.get_current_orders(
        make_table_df(spark, tables.EVENTS, samples.ALL_EVENTS)
    )
    snapshot = stream.picture()
    assert collect_sorted(snapshot.facts()) == collect_sorted(
        expected_df.select(facts.FACTS.columns)
    )
    assert collect_sorted(snapshot.summary()) == collect_sorted(
        facts.build_daily_summary(expected_df)
    )
    assert snapshot.rejected_events().count() == 1

    stream.catch_up(read_file_stream(folder / "inbox", tables.EVENTS))
    assert stream.picture() == snapshot


def test_cancellation_removes_summary_row_in_running_stream(spark, folder):
    stream = OrderStream(folder / "stream")
    input_folder = folder / "inbox"
    input_folder.make_folder()
    query = stream.start(
        read_file_stream(input_folder, tables.EVENTS, per_portion=9), "100 milliseconds"
    )
    try:
        for position, status, expected_count in [
            (1, "concluido", 1),
            (2, "cancelado", 0),
        ]:
            event_df = make_table_df(
                spark, tables.EVENTS, [make_event(position, 1, status=status)]
            )
            event_df.write.parquet((input_folder / status).path)
            query.processAllAvailable()
            assert stream.picture().summary().count() == expected_count
    finally:
        query.stop()


def test_alert_counts_accumulate_across_restarts(folder, deliver):
    stream = EventAlertStream(folder / "stream")
    deliver(stream, tables.EVENTS, [make_event(9, 0, status="lost"), make_event(8, 1)])
    deliver(stream, tables.EVENTS, [make_event(2, 1, status="")])
    assert collect_sorted(stream.result()) == [
        ("id_invalido", 1, 9, 9),
        ("status_invalido", 2, 2, 9),
    ]


def test_micro_batch_commit_is_idempotent_and_rejects_mismatched_checkpoint(
    spark, folder
):
    stream = EventAlertStream(folder)
    batch_df = make_table_df(spark, tables.EVENTS, [make_event(9, 0)])
    for batch_id in (0, 0, 1, 1):
        stream.commit_portion(batch_df, batch_id)
    with pytest.raises(IntegrityError):
        stream.commit_portion(batch_df, 0)
    assert collect_sorted(stream.result()) == [("id_invalido", 2, 9, 9)]


def test_late_sale_is_aggregated_by_sale_month(spark, folder, deliver):
    products_df = make_table_df(spark, tables.PRODUCTS, samples.PRODUCT_ROWS)
    stream = SalesSummaryStream(folder / "stream", products_df)
    deliver(
        stream,
        tables.SALES,
        [make_sale(1), make_sale(2, data_venda=date(2026, 9, 1), produto_id=3)],
    )
    excluded_sales = [make_sale(4, produto_id=9), make_sale(5, status="")]
    deliver(stream, tables.SALES, [make_sale(3, produto_id=2), *excluded_sales])
    assert collect_sorted(stream.result()) == [
        ("2026-01", "Papelaria", 2, 8000, 4800, 3200),
        ("2026-09", "Informatica", 1, 4000, 2400, 1600),
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_later_conflict_permanently_excludes_order(spark, folder, deliver):
    micro_batches = [
        [
            make_raw_order("PED1"),
            make_raw_order("PED2"),
            make_raw_order("PED3", atrasou="?"),
            make_raw_order(None),
        ],
        [
            make_raw_order("PED1", quantidade="0"),
            make_raw_order("PED2"),
            make_raw_order("PED3"),
            {},
        ],
        [make_raw_order("PED1"), make_raw_order("PED4", canal="Balcão")],
    ]
    stream = CleaningStream(folder / "stream")
    ingested_rows = []
    for micro_batch in micro_batches:
        deliver(stream, tables.RAW_ORDERS, micro_batch)
        ingested_rows += micro_batch
        raw_df = make_table_df(spark, tables.RAW_ORDERS, ingested_rows)
        assert collect_sorted(stream.clean_orders()) == collect_sorted(
            cleaning.clean_orders(raw_df)
        )
        assert collect_sorted(stream.quarantine()) == collect_sorted(
            cleaning.quarantine(raw_df)
        )
    assert collect_sorted(stream.clean_orders().select("pedido_id")) == [
        ("PED2",),
        ("PED4",),
    ]


def test_each_incoming_order_is_scored_exactly_once(spark, folder, deliver):
    feature_stats = [
        NumericFeatureStats(feature, 0, 0.0, 9.0, 2.0, 3.0, 1.5)
        for feature in NUMERIC_FEATURES
    ]
    categories = [
        ("canal", "app", 0, 0.2),
        ("canal", "site", 1, 0.3),
        ("regiao", "sul", 0, 0.4),
    ]
    vocabulary_df = make_table_df(spark, CATEGORY_WEIGHTS, categories)
    transformer = FeatureTransformer(
        10, feature_stats, {"canal": 2, "regiao": 1}, vocabulary_df
    )
    weights = dict.fromkeys(["intercepto", *transformer.numeric_columns], 0.1)
    model = DelayModel(transformer, weights, vocabulary_df, delay_rate=0.5)
    rows = [("PED1", date(2026, 1, 1), 8.0, 2, 5.0, "Site", "norte"), (None,) * 7]
    stream = ScoringStream(folder / "stream", model)
    deliver(stream, tables.NEW_ORDERS, rows)
    deliver(stream, tables.NEW_ORDERS, rows)
    assert collect_sorted(stream.scores()) == collect_sorted(
        model.score(make_table_df(spark, tables.NEW_ORDERS, rows * 2))
    )


def test_order_batches_are_deduplicated_by_name_across_restarts(spark, folder, deliver):
    deliveries = [
        [
            make_batch_row(1, 1, "a", order(1, quantidade=5)),
            make_batch_row(2, 1, "a", order(2)),
        ],
        [
            make_batch_row(3, 2, "a", order(3)),
            make_batch_row(4, 2, "b", order(2, quantidade=7)),
        ],
    ]
    for delivery in deliveries:
        stream = BatchStream(
            folder / "stream", make_table_df(spark, tables.ORDERS, [order(1)])
        )
        deliver(stream, tables.ORDER_BATCHES, delivery)
    orders_df = stream.source.orders().select("pedido_id", "quantidade", "lote")
    assert collect_sorted(orders_df) == [(1, 5, "a"), (2, 7, "b")]
    assert collect_sorted(stream.ledger()) == [
        (1, "a", 2, True, 1, 1),
        (2, "a", 1, False, 0, 0),
        (2, "b", 1, True, 0, 1),
    ]


def test_late_and_duplicate_requests_are_counted_once(folder, deliver):
    recent_request = (
        9,
        1,
        datetime(2026, 3, 1, 23, 59, tzinfo=UTC),
        "analista",
        "listar",
        None,
    )
    late_request = (1, 1, datetime(2025, 1, 1, tzinfo=UTC), None, "listar", None)
    stream = AccessStream(folder / "stream")
    deliver(stream, tables.REQUESTS, [recent_request, recent_request])
    deliver(stream, tables.REQUESTS, [late_request, recent_request])
    assert collect_sorted(stream.counts()) == [
        (date(2025, 1, 1), "nao_autenticado", 0, 1),
        (date(2026, 3, 1), "analista", 1, 0),
    ]
