"""Test every built-in query on the sample tables against a SQL or brute-force reference."""

from __future__ import annotations

import csv
import hashlib
import io
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderloom.changelog import queries as changelog
from orderloom.changelog import sql as changelog_sql
from orderloom.functions.text import normalize_text
from orderloom.governance import queries as governance
from orderloom.governance import sql as governance_sql
from orderloom.learning import queries as learning
from orderloom.learning import sql as learning_sql
from orderloom.sales import queries as sales
from orderloom.sales import sql as sales_sql
from orderloom.sources import tables
from tests import samples
from tests.brute_force import ExactModel, build_audit_chains, pairwise_auc
from tests.support import (
    assert_matches_sql,
    compact,
    make_table_df,
    run_sql,
    collect_sorted,
)

REFERENCE_SQL = {
    sales.delivery_report: sales_sql.DELIVERY_REPORT,
    sales.constraint_audit: sales_sql.CONSTRAINT_VIOLATIONS,
    sales.orphan_products: sales_sql.ORPHAN_LINES,
    sales.repeated_keys: sales_sql.DUPLICATE_LINES,
    sales.arrival_order_check: sales_sql.ARRIVAL_ORDER,
    sales.reconcile_copies: sales_sql.STORED_SALES_RECONCILIATION,
    learning.preprocess_run: learning_sql.FEATURE_MATRIX,
    learning.quarantine: learning_sql.QUARANTINE,
    learning.clean_orders: learning_sql.CLEAN_ORDERS,
    learning.quality_report: learning_sql.QUALITY_REPORT,
    learning.reason_counts: learning_sql.REASON_COUNTS,
    learning.duplicate_ids: learning_sql.DUPLICATE_IDS,
    learning.category_spellings: learning_sql.CATEGORY_SPELLINGS,
    learning.features: learning_sql.FEATURES,
    learning.temporal_split: learning_sql.TEMPORAL_SPLIT,
    learning.split_report: learning_sql.SPLIT_REPORT,
    learning.latest_orders: learning_sql.LATEST_ORDERS,
    learning.fit_numeric_params: learning_sql.NUMERIC_SCALES,
    learning.category_vocabulary: learning_sql.CATEGORY_VOCABULARY,
    learning.clip_report: learning_sql.CLIP_REPORT,
    learning.baseline_prior: learning_sql.BASELINE_ACCURACY,
    learning.roc_auc: learning_sql.FEATURE_ROC_AUC,
    changelog.load_orders: changelog_sql.CURRENT_FACTS,
    changelog.scheduled_runs: changelog_sql.STRICT_SCHEDULE,
    changelog.restart_drill: changelog_sql.RESTARTED_RUNS,
    changelog.report_export: changelog_sql.DESTINATION_INDICATORS,
    changelog.source_feed: changelog_sql.INGESTED_EVENTS,
    changelog.feed_and_load_run: changelog_sql.INGEST_AND_LOAD_RUNS,
    changelog.recent_runs: changelog_sql.RECENT_RUNS,
    changelog.event_rules: changelog_sql.INVALID_EVENTS,
    changelog.extract_batch: changelog_sql.NEXT_BATCH,
    changelog.batch_plan: changelog_sql.BATCH_PLAN,
    changelog.daily_summary: changelog_sql.DAILY_SUMMARY,
    changelog.upsert_changes: changelog_sql.UPSERT_CHANGES,
    changelog.summary_changes: changelog_sql.SUMMARY_CHANGES,
    changelog.late_orders: changelog_sql.LATE_ORDERS,
    changelog.clock_disorder: changelog_sql.OUT_OF_ORDER_TIMESTAMPS,
    changelog.run_health: changelog_sql.RUN_HEALTH,
    changelog.reconcile_destination: changelog_sql.DESTINATION_RECONCILIATION,
    governance.publish_rules: governance_sql.INVALID_ORDERS,
    governance.publish_version: governance_sql.PUBLISHED_JANUARY,
    governance.publish_run: governance_sql.PUBLICATION_TRAIL,
    governance.publish_backfill: governance_sql.MONTHLY_PUBLICATIONS,
    governance.apply_batches: governance_sql.ORDERS_AFTER_BATCHES,
    governance.compare_versions: governance_sql.CHANGED_ORDERS,
    governance.diff_report: governance_sql.CHANGES_BY_MONTH,
    governance.restore_version: governance_sql.RESTORE_STEPS,
    governance.verify_versions: governance_sql.VERSION_VERIFICATION,
    governance.consult_versions: governance_sql.VERSION_INDICATORS,
    governance.serve_requests: governance_sql.REQUEST_RESPONSES,
    governance.list_versions: governance_sql.VERSION_LIST,
    governance.archive_diffs: governance_sql.CONSECUTIVE_VERSION_CHANGES,
    governance.catalog: governance_sql.VERSION_CATALOG,
    governance.pseudonym_totals: governance_sql.CLIENT_TOTALS,
    governance.leak_scan: governance_sql.LEAKS,
    governance.access_decisions: governance_sql.ACCESS_DECISIONS,
    governance.audit_verify: governance_sql.CHAIN_VIOLATIONS,
    governance.audit_export: governance_sql.TRUSTED_RECORDS,
    governance.audit_summary: governance_sql.AUDIT_OUTCOMES,
    governance.reconcile_version: governance_sql.VERSION_RECONCILIATION,
}


@pytest.fixture(scope="module")
def data_dir(sample_tables):
    return sample_tables / "sf0.01"


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    return lambda query: query(spark, str(data_dir))


@pytest.fixture(scope="module")
def rows_of(data_dir):
    return lambda statement: run_sql(statement, data_dir).to_pylist()


@pytest.fixture(scope="module")
def partitions(rows_of):
    """Return the clean orders grouped by dataset split and sorted by ID."""
    orders = rows_of(f"""
        FROM ({learning_sql.CLEAN_ORDERS}) NATURAL JOIN ({learning_sql.TEMPORAL_SPLIT})
        ORDER BY pedido_id
    """)
    splits = {order["particao"] for order in orders}
    return {
        split: [order for order in orders if order["particao"] == split]
        for split in splits
    }


@pytest.fixture(scope="module")
def exact(partitions):
    return ExactModel(partitions["treino"])


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(result_of, data_dir, query):
    assert_matches_sql(result_of(query), REFERENCE_SQL[query], data_dir)


def test_clean_orders_are_written_sorted_by_date_and_id(result_of):
    files = sorted(
        urlparse(uri).path for uri in result_of(learning.clean_orders).inputFiles()
    )
    written_columns = pq.read_table(
        files, columns=["data_pedido", "pedido_id"]
    ).to_pydict()
    sort_keys = list(zip(*written_columns.values()))
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_trained_weights_match_reference_model(result_of, exact):
    weights = [row.coeficiente for row in result_of(learning.train_model).collect()]
    np.testing.assert_allclose(weights, exact.weights, atol=1e-3)


def test_held_out_predictions_match_reference_model(result_of, partitions, exact):
    actual = [
        row[3] for row in collect_sorted(result_of(learning.held_out_predictions))
    ]
    np.testing.assert_allclose(
        actual, exact.probabilities(partitions["teste"]), atol=1e-4
    )


def test_model_outperforms_baseline(result_of, partitions, exact):
    metrics = {row[:2]: row for row in result_of(learning.evaluate_model).collect()}
    for split in ("validacao", "teste"):
        orders, model_metrics = partitions[split], metrics[split, "regressao_logistica"]
        expected_auc = pairwise_auc(
            exact.probabilities(orders), [order["atrasou"] for order in orders]
        )
        assert (model_metrics.linhas, model_metrics.roc_auc) == (
            len(orders),
            pytest.approx(expected_auc, abs=1e-4),
        )
        assert model_metrics.acuracia > metrics[split, "baseline_prior"].acuracia


def test_new_order_scores_match_reference_model(result_of, exact):
    orders = result_of(tables.NEW_ORDERS.read)
    normalized = orders.withColumns(
        {column: normalize_text(column) for column in ("canal", "regiao")}
    )
    actual = [
        row.probabilidade_atraso
        for row in result_of(learning.score_new_orders).collect()
    ]
    expected = exact.probabilities(normalized.collect())
    np.testing.assert_allclose(sorted(actual), sorted(expected), atol=1e-4)


def test_each_clipping_variant_matches_its_reference_model(result_of, partitions):
    actual = collect_sorted(result_of(learning.estimator_run))
    for variant, clipping in learning.CLIPPING_VARIANTS.items():
        reference_model = ExactModel(partitions["treino"], clipping)
        orders = partitions["validacao"]
        values = np.array([row[2:8] for row in actual if row[0] == variant])
        np.testing.assert_allclose(
            values[:, :5], reference_model.treated(orders)[:, :5]
        )
        np.testing.assert_allclose(
            values[:, 5], reference_model.probabilities(orders), atol=1e-4
        )


def test_stage_files_match_manifest_checksums(result_of):
    files = result_of(learning.stage_manifests).collect()
    assert len({file.etapa for file in files}) == 5
    assert [f.arquivo for f in files if f.etapa_anterior is None] == [
        "pedidos_brutos.parquet"
    ]
    assert all(
        f.situacao == "OK" and f.sha256_atual == f.sha256_manifesto for f in files
    )


def test_approximate_clip_bounds_are_within_rank_tolerance(result_of, rows_of):
    train_rows = rows_of(learning_sql.TRAIN_VALUES)
    values = {row["atributo"]: np.array(row["valores"]) for row in train_rows}
    actual = collect_sorted(result_of(learning.approximate_clip_bounds))
    assert [row[:2] for row in actual] == sorted(
        (feature, len(v)) for feature, v in values.items()
    )
    for feature, _, *estimates in actual:
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            assert np.mean(values[feature] < estimate) <= quantile + 0.001
            assert np.mean(values[feature] <= estimate) >= quantile - 0.001


def test_approximate_roc_auc_is_within_tolerance(result_of, rows_of):
    exact_rows = sorted(
        tuple(row.values()) for row in rows_of(learning_sql.FEATURE_ROC_AUC)
    )
    expected = [(*row[:3], pytest.approx(row[3], abs=0.003)) for row in exact_rows]
    assert collect_sorted(result_of(learning.approximate_roc_auc)) == expected


def test_approximate_distinct_order_counts_are_within_tolerance(result_of, rows_of):
    exact_rows = sorted(
        tuple(row.values()) for row in rows_of(changelog_sql.EXACT_DISTINCT_ORDERS)
    )
    expected = [(*row[:2], pytest.approx(row[2], rel=0.03)) for row in exact_rows]
    assert collect_sorted(result_of(changelog.distinct_orders)) == expected


def test_encrypted_copy_contains_all_orders(result_of, rows_of):
    payloads = {
        order["pedido_id"]: compact(order).encode() for order in rows_of("FROM pedidos")
    }
    expected = [
        (order_id, hashlib.sha256(payload).hexdigest(), True, True)
        for order_id, payload in payloads.items()
    ]
    assert collect_sorted(result_of(governance.encrypted_copy).drop("cifra")) == sorted(
        expected
    )


def test_audit_chains_match_sequential_reference(result_of, rows_of, keys):
    expected = build_audit_chains(rows_of("FROM solicitacoes"), keys.signing.material)
    assert collect_sorted(result_of(governance.audit_append)) == sorted(expected)


@pytest.fixture(scope="module")
def faulty_tables(spark, tmp_path_factory):
    """Write tables with an invalid sale, an invalid order, and too few days for a temporal split."""
    folder = tmp_path_factory.mktemp("faulty")
    for table, rows in [
        (tables.PRODUCTS, samples.PRODUCT_ROWS),
        (tables.SALES, [*samples.SALE_ROWS, samples.make_sale(13, quantidade=0)]),
        (tables.ORDERS, [*samples.ORDER_ROWS, samples.order(9, status="lost")]),
        (tables.RAW_ORDERS, samples.make_order_history(days=59)),
    ]:
        pq.write_table(
            make_table_df(spark, table, rows).toArrow(),
            folder / f"{table.name}.parquet",
        )
    return folder


def test_calls_after_rejected_publish_are_audited_as_failed(spark, faulty_tables):
    audit_trail = governance.publish_run(spark, str(faulty_tables))
    assert audit_trail.filter("status = 'falha'").count() == 4
    assert_matches_sql(audit_trail, governance_sql.PUBLICATION_TRAIL, faulty_tables)
