"""Tests for physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re

import pytest

from orderloom.changelog import queries as changelog
from orderloom.governance import queries as governance
from orderloom.learning import cleaning
from orderloom.learning import queries as learning
from orderloom.sales import queries as sales
from orderloom.sources.tables import RAW_ORDERS
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, sample_tables):
    return lambda query: get_physical_plan(query(spark, str(sample_tables / "sf0.001")))


def count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange$", plan_text, re.MULTILINE))


def test_checkpoint_filter_is_pushed_down_to_changelog_scan(plan):
    pushdown_pattern = r"PushedFilters: .*GreaterThan\(event_seq,\d+\), LessThanOrEqual\(event_seq,\d+\)"
    assert re.search(pushdown_pattern, plan(changelog.extract_batch))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (changelog.event_rules, 0),
        (governance.publish_rules, 0),
        (governance.leak_scan, 0),
        (sales.orphan_products, 0),
        (learning.features, 1),
        (governance.verify_versions, 1),
        (governance.pseudonym_totals, 1),
        (
            lambda spark, data_dir: cleaning.validate_orders(
                RAW_ORDERS.read(spark, data_dir)
            ),
            1,
        ),
        (changelog.summary_changes, 2),
    ],
)
def test_shuffle_count(plan, query, expected):
    assert count_shuffles(plan(query)) == expected


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "query",
    [
        sales.delivery_report,
        sales.constraint_audit,
        changelog.batch_plan,
        changelog.clock_disorder,
        learning.roc_auc,
        governance.archive_diffs,
        governance.list_versions,
        governance.audit_verify,
    ],
)
def test_plan_requires_no_broadcast_cross_join_or_row_wise_python_udf(plan, query):
    assert not re.search("Broadcast|CartesianProduct|BatchEvalPython", plan(query))
