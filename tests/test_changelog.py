"""Tests for change log validation, incremental loading, batch ingestion and export."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, expr

from orderloom.changelog import diagnostics, extraction, facts, history, rules
from orderloom.changelog.export import export_report, read_exported_indicators
from orderloom.changelog.feeding import EventSource
from orderloom.changelog.loading import Loader, LoadOptions
from orderloom.errors import (
    IntegrityError,
    InvalidArgument,
    QualityError,
    SchemaMismatch,
)
from orderloom.plans.changes import ChangePipeline
from orderloom.sources import commits, manifests
from orderloom.sources.csv import read_csv
from orderloom.sources.tables import EVENTS, ORDER_BATCHES
from tests.brute_force import fingerprint
from tests.samples import (
    ALL_EVENTS,
    BATCH_ROWS,
    FIRST_EVENTS,
    make_batch_row,
    make_event,
    order,
)
from tests.support import (
    list_files,
    make_table_df,
    measure_shuffle_and_output_rows,
    setting,
    tamper,
    collect_sorted,
    measure_jobs_and_input_rows,
)

# Checkpoint, orders, completed orders, revenue, cost and profit.
EXPECTED_AFTER_FIRST_EVENTS = (6, 6, 4, 57500, 37000, 20500)
EXPECTED_AFTER_ALL_EVENTS = (11, 8, 6, 104500, 65500, 39000)


@pytest.fixture
def short_log(spark):
    return make_table_df(spark, EVENTS, FIRST_EVENTS)


@pytest.fixture
def log(spark):
    return make_table_df(spark, EVENTS, ALL_EVENTS)


@pytest.fixture
def loader(folder):
    return Loader(folder / "destination")


def totals(loader):
    return tuple(loader.picture().totals[name] for name in history.TOTALS.columns)


def counts(run):
    return run.eventos_lidos, run.pedidos_alterados


def test_invalid_events_list_all_violated_rules(spark):
    invalid_cases = [
        ({"pedido_id": 0}, "id_invalido"),
        ({"quantidade": 0}, "quantidade_invalida"),
        ({"custo_centavos": -(2**63)}, "valor_negativo;limite_excedido"),
        ({"desconto_centavos": 10001}, "desconto_excessivo"),
        ({"quantidade": 2**62, "preco_centavos": 4}, "limite_excedido;total_excessivo"),
        (
            {"status": "Concluido", "categoria": "\t\xa0"},
            "status_invalido;categoria_vazia",
        ),
        ({"data_venda": "2026-99-01"}, "data_invalida"),
        ({"alterado_em": "2026-01-04T08:00:00"}, "horario_invalido"),
        ({"data_venda": None, "alterado_em": None}, "valor_ausente"),
    ]
    boundary_event = make_event(
        99, 1, quantidade=1000, preco_centavos=10**9, desconto_centavos=10**9
    )
    events = [
        make_event(n + 1, 1) | overrides
        for n, (overrides, _) in enumerate(invalid_cases)
    ] + [boundary_event]
    invalid_rows = (
        rules.filter_invalid_events(make_table_df(spark, EVENTS, events))
        .orderBy("event_seq")
        .collect()
    )
    assert [row.regras for row in invalid_rows] == [
        violations for _, violations in invalid_cases
    ]


def test_rejects_mismatched_schema(log):
    with pytest.raises(SchemaMismatch):
        rules.filter_valid_events(log.select(sorted(log.columns)))


class TestLoading:
    def test_initial_load_rerun_and_incremental_load(self, loader, short_log, log):
        assert (counts(loader.load(short_log)), totals(loader)) == (
            (6, 6),
            EXPECTED_AFTER_FIRST_EVENTS,
        )
        assert (counts(loader.load(short_log)), totals(loader)) == (
            (0, 0),
            EXPECTED_AFTER_FIRST_EVENTS,
        )
        assert (counts(loader.load(log)), totals(loader)) == (
            (5, 5),
            EXPECTED_AFTER_ALL_EVENTS,
        )
        orders = {row.pedido_id: row for row in loader.picture().facts().collect()}
        assert orders[4].status == "cancelado"
        assert (orders[8].event_seq, orders[8].data_venda) == (11, date(2026, 1, 1))

    def test_replay_does_not_overwrite_newer_records(self, loader, log):
        assert counts(loader.load(log)) == (11, 8)
        replay = loader.load(log, LoadOptions(limit=6, replay_from=0))
        assert (counts(replay), totals(loader)) == ((6, 0), EXPECTED_AFTER_ALL_EVENTS)

    def test_rejects_replay_past_checkpoint_and_stale_source(
        self, loader, short_log, log
    ):
        loader.load(log)
        with pytest.raises(InvalidArgument):
            loader.load(log, LoadOptions(replay_from=12))
        with pytest.raises(IntegrityError):
            loader.load(short_log)
        recent_runs_df = history.get_recent_runs(loader.history.runs()).select(
            "posicao", "status"
        )
        assert collect_sorted(recent_runs_df) == [
            (1, "falha"),
            (2, "falha"),
            (3, "sucesso"),
        ]
        assert totals(loader) == EXPECTED_AFTER_ALL_EVENTS

    def test_scheduled_loads_advance_checkpoint_to_last_event_read(
        self, loader, short_log
    ):
        runs = loader.load_repeatedly(
            lambda: short_log, LoadOptions(limit=2), 9, until_idle=True
        )
        checkpoints_df = loader.report(runs).select(
            "execucao", "checkpoint", "pendentes"
        )
        assert collect_sorted(checkpoints_df) == [
            (1, 2, 4),
            (2, 4, 2),
            (3, 6, 0),
            (4, 6, 0),
        ]

    def test_scheduled_loads_continue_after_empty_batch(self, loader, short_log, log):
        log_snapshots = iter([short_log, short_log, log])
        runs = loader.load_repeatedly(
            lambda: next(log_snapshots), LoadOptions(), repetitions=3
        )
        assert [run.eventos_lidos for run in runs] == [6, 0, 5]

    @pytest.mark.parametrize(
        "fault", [make_event(7, 7, quantidade=-1), make_event(-1, 7), make_event(6, 7)]
    )
    def test_strict_mode_rejects_entire_batch_on_invalid_event(
        self, spark, folder, loader, fault
    ):
        with pytest.raises(QualityError):
            loader.load(
                make_table_df(spark, EVENTS, [*FIRST_EVENTS, fault]),
                LoadOptions(strict=True),
            )
        assert (loader.picture().checkpoint, loader.picture().facts().count()) == (0, 0)
        assert collect_sorted(loader.history.runs().select("status", "tentativas")) == [
            ("falha", 1)
        ]
        (alert,) = list_files(folder / "destination" / "alertas")
        assert "QualityError" in alert.read_text()

    def test_invalid_events_are_quarantined_once(self, spark, loader):
        log = make_table_df(
            spark, EVENTS, [*FIRST_EVENTS, make_event(7, 1, status="lost")]
        )
        loader.load(log)
        loader.load(log)
        rejected_df = loader.picture().rejected_events().select("event_seq", "regras")
        assert (collect_sorted(rejected_df), totals(loader)) == (
            [(7, "status_invalido")],
            EXPECTED_AFTER_FIRST_EVENTS,
        )

    def test_failure_before_commit_leaves_snapshot_unchanged(
        self, loader, short_log, log
    ):
        def fail_before_commit(pending):
            assert (pending.facts().count(), loader.picture().facts().count()) == (8, 6)
            assert loader.history.runs().filter("status = 'executando'").count() == 1
            raise OSError("power cut")

        loader.load(short_log)
        with pytest.raises(OSError):
            loader.load(log, LoadOptions(before_commit=fail_before_commit))
        assert totals(loader) == EXPECTED_AFTER_FIRST_EVENTS
        assert (counts(loader.load(log)), totals(loader)) == (
            (5, 5),
            EXPECTED_AFTER_ALL_EVENTS,
        )

    def test_retries_from_new_checkpoint_after_commit_conflict(
        self, loader, short_log, log
    ):
        def run_concurrent_load_once(_pending):
            if not loader.picture().checkpoint:
                loader.load(short_log)

        run = loader.load(
            log, LoadOptions(before_commit=run_concurrent_load_once, pause_seconds=0)
        )
        assert (run.tentativas, counts(run), totals(loader)) == (
            2,
            (5, 5),
            EXPECTED_AFTER_ALL_EVENTS,
        )

    @pytest.mark.parametrize(
        "options", [{"limit": 0}, {"replay_from": -1}, {"attempts": 0}]
    )
    def test_rejects_invalid_load_options(self, options):
        with pytest.raises(InvalidArgument):
            LoadOptions(**options)

    def test_incremental_loads_match_full_recomputation(self, spark, loader):
        rng = random.Random(4)
        events = [
            make_event(
                3 * n + 1,
                rng.choice([1, 1, *rng.sample(range(2, 40), 4)]),
                data_venda=f"2026-01-{rng.randint(1, 32):02d}",
                categoria=rng.choice(["Casa", " casa\t", "Ótica"]),
                quantidade=rng.randint(0, 9),
                status=rng.choice(["concluido", "concluido", "cancelado"]),
            )
            for n in range(150)
        ]
        log = make_table_df(spark, EVENTS, events)
        loader.load_repeatedly(lambda: log, LoadOptions(limit=40), repetitions=4)
        valid_events = [
            e for e in events if e["quantidade"] and not e["data_venda"].endswith("32")
        ]
        latest_seq_by_order = {e["pedido_id"]: e["event_seq"] for e in valid_events}
        assert (
            dict(loader.picture().facts().select("pedido_id", "event_seq").collect())
            == latest_seq_by_order
        )
        assert [row[2:] for row in loader.picture().reconcile(log).collect()] == [
            (0, 0, 0)
        ] * 2

    def test_consecutive_invalid_events_do_not_stall_scheduled_loads(
        self, spark, loader
    ):
        invalid_events = [
            make_event(event_seq, 1, quantidade=0) for event_seq in (2, 3, 4)
        ]
        log = make_table_df(
            spark, EVENTS, [make_event(1, 1), *invalid_events, make_event(5, 2)]
        )
        loader.load_repeatedly(lambda: log, LoadOptions(limit=2), 9, until_idle=True)
        assert (
            loader.picture().checkpoint,
            loader.picture().rejected_events().count(),
        ) == (5, 3)


def test_export_writes_consistent_snapshot_with_manifest(
    folder, loader, short_log, log
):
    loader.load(short_log)
    snapshot = loader.picture()
    loader.load(log)
    export_dir = export_report(snapshot, folder / "exports")
    assert read_exported_indicators(export_dir).first() == (
        6,
        4,
        57500,
        37000,
        20500,
        6,
    )
    assert read_csv(
        export_dir / facts.FACTS.name, facts.FACTS
    ).collect() == collect_sorted(snapshot.facts())
    manifest = (export_dir / manifests.MANIFEST).read_json()
    assert manifest["checkpoint"] == 6
    assert [manifest[manifests.FILES]] == manifests.summarize_sources(export_dir)
    assert (
        manifest[manifests.FILES]["total"] == len(list_files(export_dir, "*.csv")) + 1
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_export_merges_and_sorts_facts_in_one_shuffle(spark, folder, loader):
    initial_events = [make_event(n, 1001 - n) for n in range(1, 1001)]
    new_events = [
        make_event(1000 + n, 11 * n, status="cancelado") for n in range(1, 101)
    ]
    loader.load(make_table_df(spark, EVENTS, initial_events))
    loader.load(make_table_df(spark, EVENTS, initial_events + new_events))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        rows_shuffled, _ = measure_shuffle_and_output_rows(
            spark, lambda: export_report(loader.picture(), folder / "exports")
        )
    assert rows_shuffled < 1200
    files = list_files(folder / "exports", f"{facts.FACTS.name}/*.csv")
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    assert len(files) > 1
    assert lines == [
        ",".join(map(str, row)) for row in collect_sorted(loader.picture().facts())
    ]


def test_large_log_is_stored_and_loaded_without_rewrites(
    spark, folder, loader, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_UNCLUSTERED_ROWS", 100)
    log = make_table_df(spark, EVENTS, [make_event(n, n) for n in range(1, 1001)])
    source = EventSource(folder / "source")
    assert measure_shuffle_and_output_rows(spark, lambda: source.initialize(log)) == (
        1000,
        2000,
    )
    _, rows_written = measure_shuffle_and_output_rows(
        spark, lambda: loader.load(source.events())
    )
    # 1,000 rows each for the extracted, transformed and fact tables.
    assert 3000 <= rows_written < 3100


def test_batches_are_ingested_once_with_contiguous_sequence_numbers(
    spark, folder, short_log
):
    rows = [
        make_batch_row(50, 1, "a", order(1, quantidade=8)),
        make_batch_row(10, 2, "b", order(1, cliente_simulado=None)),
        make_batch_row(20, 2, "b", order(9, categoria=None)),
        make_batch_row(30, 3, "a", order(10)),
    ]
    batches_df = make_table_df(spark, ORDER_BATCHES, rows)
    source = EventSource(folder)
    source.initialize(short_log)
    assert collect_sorted(source.feed(batches_df).select("event_seq", "lote")) == [
        (7, "b"),
        (8, "a"),
    ]
    assert source.feed(batches_df).count() == 0
    assert (source.events().count(), source.orders().count()) == (8, 6)
    assert source.orders().filter("pedido_id = 1").first().quantidade == 8
    assert collect_sorted(source.applied_batches()) == [("a", 1), ("b", 2)]
    assert collect_sorted(source.incomplete_rows().select("linha")) == [(20,)]


def test_export_failure_does_not_roll_back_pipeline_load(spark, folder, short_log):
    pipeline = ChangePipeline(folder)
    pipeline.exports.write_bytes(b"a file where the folder should be")
    pipeline.run(short_log)
    run = pipeline.run(short_log, make_table_df(spark, ORDER_BATCHES, BATCH_ROWS))
    assert (counts(run), totals(pipeline.loader)) == ((5, 5), EXPECTED_AFTER_ALL_EVENTS)


def test_batch_limit_counts_events_regardless_of_sequence_gaps(spark):
    log = make_table_df(
        spark,
        EVENTS,
        [make_event(event_seq, 1) for event_seq in (3, 40, 41, 900, 2**40)],
    )
    batch = extraction.get_next_batch(log, after=3, limit=3)
    assert (batch.events.count(), batch.last, batch.top) == (3, 900, 2**40)
    assert extraction.get_next_batch(log, after=2**40, limit=3).events.count() == 0
    assert collect_sorted(extraction.plan_batches(log, 3)) == [
        (1, 3, 1, 0, 41, 2**40 - 41, 0, True),
        (2, 2, 1, 41, 2**40, 0, 0, True),
    ]


def test_category_change_moves_order_between_summary_rows(spark):
    unchanged_order_event = make_event(2, 2, categoria="other")
    log = make_table_df(
        spark,
        EVENTS,
        [
            make_event(1, 1, categoria="a"),
            unchanged_order_event,
            make_event(3, 1, categoria="B"),
        ],
    )
    assert [row[1:6] for row in collect_sorted(facts.diff_summary_since(log, 2))] == [
        ("a", "removido", 1, 0, -10000),
        ("b", "adicionado", 0, 1, 10000),
    ]


def test_backdated_order_is_flagged_as_late_arriving(log):
    assert collect_sorted(diagnostics.find_late_orders(log)) == [
        (8, 11, date(2026, 1, 1), date(2026, 1, 4), 3)
    ]


def test_out_of_order_detection_accounts_for_utc_offsets(spark):
    timestamps = [
        "2026-01-01T12:00:00Z",
        "2026-01-01T09:00:00-03:00",
        "2026-01-01T13:00:00+02:00",
    ]
    events = [
        make_event(n + 1, 1, alterado_em=ts) for n, ts in enumerate(timestamps)
    ] + [make_event(9, 2)]
    assert collect_sorted(
        diagnostics.find_out_of_order_timestamps(make_table_df(spark, EVENTS, events))
    ) == [(1, 3, 1, 3, 2)]


def test_distinct_order_estimates_are_within_tolerance_and_deduplicated_in_total(spark):
    january = [make_event(n, n) for n in range(1, 20_001)]
    february = [
        make_event(20_000 + n, n % 50 + 1, data_venda="2026-02-01")
        for n in range(1, 201)
    ]
    log = make_table_df(spark, EVENTS, [*january, *february, make_event(0, 30_000)])
    assert collect_sorted(diagnostics.estimate_distinct_orders(log)) == [
        ("2026-01", 20_000, pytest.approx(20_000, rel=0.03)),
        ("2026-02", 200, 50),
        ("total", 20_200, pytest.approx(20_000, rel=0.03)),
    ]
    assert collect_sorted(diagnostics.estimate_distinct_orders(log.limit(0))) == [
        ("total", 0, 0)
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_upsert_avoids_full_fact_table_scan(spark, folder, loader, monkeypatch):
    monkeypatch.setattr(commits, "MAX_UNCLUSTERED_ROWS", 2_000)
    seed_df = make_table_df(spark, EVENTS, [make_event(1, 1)])
    initial_events_df = seed_df.withColumn(
        "event_seq", expr("explode(sequence(1L, 60000))")
    )
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "30"),
    ):
        loader.load(initial_events_df.withColumn("pedido_id", col("event_seq")))
    assert len(list_files(folder / "destination" / facts.FACTS.name)) == 30
    new_events_df = make_table_df(
        spark,
        EVENTS,
        [make_event(60_001, 2, status="cancelado"), make_event(60_002, 70_000)],
    )
    _, rows_read = measure_jobs_and_input_rows(
        spark, lambda: loader.load(new_events_df)
    )
    assert 0 < rows_read < 6_000
    totals = loader.picture().totals
    assert (totals["pedidos_no_destino"], totals["pedidos_concluidos"]) == (
        60_001,
        60_000,
    )


def test_recheck_detects_modified_and_missing_run_files(folder, loader, log):
    for _ in range(4):
        loader.load(log, LoadOptions(limit=4))
    facts_before = collect_sorted(loader.picture().facts())
    tamper(
        list_files(folder, "000001-*/extraidos/*")[0], lambda content: content + b" "
    )
    list_files(folder, "000002-*/transformados/*")[0].unlink()
    results = loader.recheck().orderBy("pasta").collect()
    assert [
        (row.situacao, row.eventos_lidos, row.checkpoint_depois) for row in results
    ] == [
        ("arquivo_alterado", 4, 4),
        ("arquivo_ausente", 4, 8),
        ("OK", 3, 11),
        ("OK", 0, 11),
    ]
    assert results[0].impressao_extraidos == fingerprint(collect_sorted(log)[:4])
    assert results[3].impressao_transformados == "0"
    assert collect_sorted(loader.picture().facts()) == facts_before


def test_manifest_write_failure_does_not_roll_back_load(loader, log, monkeypatch):
    def raise_disk_full(*_args):
        raise OSError("disk full")

    monkeypatch.setattr(manifests, "write_manifest", raise_disk_full)
    assert loader.load(log).status == "sucesso"
    assert (loader.picture().checkpoint, loader.recheck().count()) == (11, 0)
