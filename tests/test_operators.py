"""Check generic operators against brute-force results, with one hot key in a third of the rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnotnull, lit, substring

from orderloom.errors import InvalidArgument, QualityError
from orderloom.operators import compare, dedup, metrics, ordered, rules, selection, skew
from orderloom.sources.parquet import write_table
from tests.brute_force import pairwise_auc
from tests.support import (
    assert_same_rows,
    sort_rows,
    get_physical_plan,
    make_df,
    collect_sorted,
)

HOT_KEY = 7


@pytest.fixture(scope="module")
def skewed_rows():
    """Return (key, position, value) rows with unique positions and some null keys and values."""
    rng = random.Random(1)
    positions = [*rng.sample(range(-500, 5000), 597), 2**62, 2**62 + 1, -(2**63)]
    keys = [
        HOT_KEY if i % 3 == 0 else rng.choice([None, *range(100, 200)])
        for i in range(600)
    ]
    return [
        (k, p, rng.choice([None, None, *range(5)])) for k, p in zip(keys, positions)
    ]


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    return make_df(spark, skewed_rows, key="bigint", position="bigint", value="bigint")


@pytest.mark.parametrize("within", [["key"], []])
def test_running_aggregates_over_preceding_rows(skewed, skewed_rows, within):
    actual_df = ordered.with_running_aggregates(
        skewed,
        "position",
        within,
        count=ordered.count_before(),
        greatest=ordered.max_before("value"),
        first=ordered.first_before("value"),
        last=ordered.last_before("value"),
    )
    expected = []
    for key, position, value in skewed_rows:
        group = [(p, v) for k, p, v in skewed_rows if k == key or not within]
        preceding_rows = sorted((p, v) for p, v in group if p < position)
        non_null_values = [v for _, v in preceding_rows if v is not None] or [None]
        if key is not None or not within:
            expected.append(
                (
                    key,
                    position,
                    value,
                    len(preceding_rows),
                    max(non_null_values),
                    non_null_values[0],
                    non_null_values[-1],
                )
            )
    assert collect_sorted(actual_df) == sort_rows(expected)


def test_hot_key_is_split_into_small_slices(skewed, skewed_rows):
    sliced_df = ordered.with_slice(
        skewed, "position", skew.profile_skew(skewed, ["key"], "position")
    )
    max_slice_size = (
        sliced_df.groupBy("key", ordered.SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < len(skewed_rows) / 10


def test_explicit_slices_support_non_numeric_ordering(spark):
    names_df = make_df(spark, zip(["b2", "a1", "c1", "a2", "b1"]), name="string")
    actual_df = ordered.with_running_aggregates_by_slice(
        names_df, "name", substring("name", 1, 1), previous=ordered.last_before("name")
    )
    assert collect_sorted(actual_df) == [
        ("a1", None),
        ("a2", "a1"),
        ("b1", "a2"),
        ("b2", "b1"),
        ("c1", "b2"),
    ]


def test_ordered_operators_accept_empty_input_and_reject_zero_batch_size(skewed):
    empty_df = skewed.limit(0)
    assert (
        ordered.with_running_aggregates(
            empty_df, "position", n=ordered.count_before()
        ).count()
        == 0
    )
    assert (
        ordered.with_running_aggregates(
            empty_df, "position", ["key"], n=ordered.count_before()
        ).count()
        == 0
    )
    with pytest.raises(InvalidArgument):
        ordered.batch_number("n", 0)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_is_salted_and_matches_unsalted_join(spark, skewed, how):
    lookup_rows = [(key, f"name {key}") for key in [HOT_KEY, *range(100, 150)]]
    lookup_df = make_df(spark, lookup_rows, key="int", name="string")
    joined_df = skew.lookup_join(skewed, lookup_df, ["key"], how, ["position"])
    assert "_salt" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )


def test_small_lookup_uses_broadcast_join(spark, skewed):
    lookup_df = make_df(spark, [(HOT_KEY,)], key="bigint")
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.lookup_join(skewed, lookup_df, ["key"], "inner", [])
    )


def test_nth_smallest_matches_sorted_values(skewed, skewed_rows):
    positions = [*sorted(position for _, position, _ in skewed_rows), None]
    extent = selection.column_extent(skewed, "position")
    for rank in (1, 2, 300, 599, 600, 601):
        assert (
            selection.nth_smallest(skewed, "position", rank, extent)
            == positions[rank - 1]
        )


def test_integer_quantiles_use_only_rows_matching_condition(skewed, skewed_rows):
    positions = sorted(
        position for _, position, value in skewed_rows if value is not None
    )
    fractions = [Fraction(1, 3), Fraction(1, 2), Fraction(1)]
    actual = selection.integer_quantiles(
        skewed, "position", fractions, isnotnull("value")
    )
    assert actual == [
        positions[math.ceil(fraction * len(positions)) - 1] for fraction in fractions
    ]
    assert selection.integer_quantiles(skewed, "position", fractions, lit(False)) == []


def test_exact_quantiles_match_numpy_across_distributions(spark):
    rng = np.random.default_rng(2)
    columns = {
        "wide": (rng.choice([-1, 1], 500) * 10 ** rng.uniform(-300, 300, 500)).tolist(),
        "narrow": (1e9 + rng.integers(0, 10**6, 500) * 1e-6).tolist(),
        "tied": rng.choice([-0.0, 0.0, 2.5], 500).tolist(),
        "single": [4.0] + [None] * 499,
        "absent": [None] * 500,
    }
    df = make_df(spark, zip(*columns.values()), **dict.fromkeys(columns, "double"))
    fractions = [0, 0.01, 0.5, 0.99, 1]
    actual = selection.exact_quantiles(df, list(columns), fractions)
    assert actual.keys() == columns.keys() - {"absent"}
    for name, quantiles in actual.items():
        non_null_values = [value for value in columns[name] if value is not None]
        assert quantiles == pytest.approx(
            np.quantile(non_null_values, fractions), rel=1e-13, abs=0
        )


def test_latest_and_earliest_per_key_preserve_nulls(spark):
    rows = [(1, 1, "a"), (1, 2, None), (2, 3, "b")]
    df = make_df(spark, rows, key="int", at="int", value="string")
    latest_df = dedup.latest_per_key(df, "key", "at", n=count("*"))
    assert collect_sorted(latest_df) == [(1, 2, None, 2), (2, 3, "b", 1)]
    assert collect_sorted(dedup.earliest_per_key(df, "key", "at")) == [
        (1, 1, "a"),
        (2, 3, "b"),
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_small_key_set_is_pushed_down_to_target_scan(spark, folder):
    target_df = write_table(spark.range(10_000), folder / "stored").rows
    incoming_df = make_df(spark, [(9_990,), (10_005,)], id="bigint")
    new_keys_df = dedup.filter_new_keys(incoming_df, target_df, "id")
    for key in (9990, 10005):
        assert (
            f"And(GreaterThanOrEqual(id,{key}),LessThanOrEqual(id,{key}))"
            in get_physical_plan(new_keys_df)
        )
    assert collect_sorted(new_keys_df) == [(10_005,)]
    assert collect_sorted(dedup.prefilter_by_keys(target_df, incoming_df, "id")) == [
        (9_990,)
    ]
    assert dedup.filter_new_keys(incoming_df.limit(0), target_df, "id").count() == 0


def test_upsert_keeps_only_new_keys_and_strictly_newer_rows(spark):
    target_df = make_df(spark, [(1, 5), (2, 5), (3, 5)], key="int", at="int")
    incoming_df = make_df(spark, [(1, 4), (2, 5), (3, 6), (4, 1)], key="int", at="int")
    upserts_df = dedup.filter_upsert_rows(incoming_df, target_df, "key", "at")
    assert collect_sorted(upserts_df.select("key", "antes.at")) == [(3, 5), (4, None)]


def test_version_counts_and_deduplication_handle_hot_regular_and_null_keys(
    skewed, skewed_rows
):
    row_counts = Counter((key, value) for key, _, value in skewed_rows)
    version_counts = Counter(key for key, _ in row_counts)
    actual_df = dedup.count_distinct_versions(skewed.drop("position"), "key")
    assert collect_sorted(actual_df) == sort_rows(
        (k, v, n, version_counts[k]) for (k, v), n in row_counts.items()
    )
    deduplicated_df = dedup.deduplicate_and_drop_conflicts(
        skewed.drop("position"), "key"
    )
    assert collect_sorted(deduplicated_df) == sort_rows(
        row for row in row_counts if version_counts[row[0]] == 1
    )


def test_failed_rules_are_listed_in_order_and_nulls_pass(spark):
    failed_rules_col = rules.failed_rules({"small": "x < 5", "odd": col("x") % 2 == 1})
    df = make_df(spark, [(1, 1), (2, 6), (3, None), (3, 8)], key="int", x="int")
    assert [rule_names for (rule_names,) in df.select(failed_rules_col).collect()] == [
        "small;odd",
        "",
        "",
        "",
    ]
    assert (
        rules.require_valid(df.filter("key = 2"), failed_rules_col, "key", "rows") == 1
    )
    with pytest.raises(QualityError) as exc_info:
        rules.require_valid(df, failed_rules_col, "key", "rows")
    assert exc_info.value.details == {"linhas": 4, "invalidas": 1, "repetidas": 1}


def test_table_comparison_is_exact_and_null_safe(spark):
    column_types = {"key": "int", "a": "string", "b": "int"}
    left_df = make_df(
        spark,
        [(1, None, None), (2, "x", 1), (3, "x", None), (4, None, None)],
        **column_types,
    )
    right_df = make_df(
        spark, [(1, None, None), (2, "X", 2), (3, "x", 0), (5, "x", 1)], **column_types
    )
    assert collect_sorted(compare.summarize_diff("t", left_df, right_df, ["key"])) == [
        ("t", 1, 1, 1, 2)
    ]
    reconciliation = collect_sorted(
        compare.reconcile(left_df, right_df, "key", "left", "right")
    )
    assert reconciliation == [
        ("a", 1, 2),
        ("b", 2, 2),
        ("igual", 1, 1),
        ("left", 1, 4),
        ("right", 1, 5),
    ]


def test_fingerprint_depends_on_content_not_partitioning(skewed):
    def compute_fingerprint(df):
        return compare.fingerprint(df, concat_ws(",", *df.columns)).first()

    assert compute_fingerprint(skewed) == compute_fingerprint(
        skewed.repartition(7, "value")
    )
    assert compute_fingerprint(skewed) != compute_fingerprint(
        skewed.replace(2**62, 0, "position")
    )


def test_threshold_metrics(spark):
    label_score_counts = {(0, 0.1): 101, (0, 0.5): 35, (1, 0.49): 51, (1, 0.9): 53}
    rows = [("both", *pair) for pair in Counter(label_score_counts).elements()] + [
        ("one class", 0, 0.2)
    ]
    scored_df = make_df(spark, rows, name="string", label="int", p="double")
    balanced_accuracy = (101 / 136 + 53 / 104) / 2
    expected = [
        (
            "both",
            101,
            35,
            51,
            53,
            154 / 240,
            balanced_accuracy,
            53 / 88,
            53 / 104,
            53 / 96,
        ),
        ("one class", 1, 0, 0, 0, 1, 1, 0, 0, 0),
    ]
    assert_same_rows(
        collect_sorted(metrics.threshold_metrics(scored_df, ["name"], "p", "label")),
        expected,
    )
    metrics_df = metrics.classification_metrics(scored_df, ["name"], "p", "label")
    assert_same_rows(
        collect_sorted(metrics_df.select("name", *metrics.CONFUSION, *metrics.RATIOS)),
        expected,
    )
    _, labels, scores = zip(*rows[:-1])
    expected_aucs = [("both", pairwise_auc(scores, labels)), ("one class", None)]
    assert_same_rows(
        collect_sorted(metrics_df.select("name", "roc_auc")), expected_aucs
    )


@pytest.mark.parametrize(
    ("area", "error"),
    [
        (metrics.roc_auc_by_column, 1e-12),
        (metrics.approximate_roc_auc_by_column, 0.003),
    ],
)
def test_roc_auc_matches_pairwise_reference(spark, area, error):
    rng = random.Random(3)
    labels = [int(rng.random() < 0.1) for _ in range(4000)]
    scores = {
        "smooth": [
            rng.choice([1e300, *[rng.gauss(label, 1)] * 30]) for label in labels
        ],
        "tied": [rng.choice([None, -0.0, 0.0, float(label)]) for label in labels],
        "one_class": [None if label else 1.0 for label in labels],
        "absent": [None] * len(labels),
    }
    column_types = dict.fromkeys(scores, "double")
    df = make_df(spark, zip(labels, *scores.values()), y="int", **column_types)
    actual = {row.atributo: row for row in area(df, list(scores), "y").collect()}
    for name in ("smooth", "tied"):
        expected = pairwise_auc(scores[name], labels)
        assert actual[name].roc_auc == pytest.approx(expected, abs=error)
    assert actual["one_class"][1:] == (0, labels.count(0), None)
    assert actual["absent"][1:] == (0, 0, None)
