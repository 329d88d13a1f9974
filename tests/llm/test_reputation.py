"""Tests for URL rules and host reputation. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from orderloom.llm import queries, urls
from orderloom.llm.reputation import (
    beta_quantile,
    compute_host_reputation,
    classify_urls,
)
from tests.llm.corpora import row_multiset, documents, with_conflicting_columns
from tests.support import make_df


def make_outcomes_df(spark, counts):
    rows = [
        (f"https://{host}/{page}", page < bad_count)
        for host, (bad_count, page_count) in counts.items()
        for page in range(page_count)
    ]
    return with_conflicting_columns(
        make_df(spark, [*rows, (None, None)], url="string", is_bad="boolean")
    )


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, page_id="bigint", url="string")
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?x/y", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("x://É.org/fr/\n://b/", "É.org", "/fr/\n://b/", "org/fr/", "allow"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (f"http://a.b/{'x' * 10**6}", "a.b", f"/{'x' * 10**6}", None, "allow"),
    ]
    pages_df = make_pages_df(spark, [(None, url) for url, *_ in cases])
    result_df = classify_urls(pages_df, make_outcomes_df(spark, {}), queries.URL_RULES)
    assert row_multiset(result_df, "host", "path", "rule", "verdict") == Counter(
        case[1:] for case in cases
    )


def test_extracts_registered_domain_and_public_suffix(spark):
    cases = [
        ("me:pw@www.shop.co.uk.:8080", "shop.co.uk", "co.uk"),
        ("a.b.example.com", "example.com", "com"),
        ("192.0.2.1:80", "192.0.2.1", ""),
        ("localhost", "localhost", "localhost"),
    ]
    hosts_df = make_df(spark, [case[:1] for case in cases], host="string")
    domain_and_suffix = urls.extract_domain_and_suffix(
        urls.normalize_host(col("host")), urls.PUBLIC_SUFFIXES
    )
    assert row_multiset(hosts_df.select("host", *domain_and_suffix)) == Counter(cases)


def test_blocks_bad_hosts_and_shrinks_sparse_hosts_toward_parent_priors(
    spark, without_broadcasts
):
    domains = [f"good{i}.{suffix}" for i in range(5) for suffix in "xy"]
    counts = {f"h{h}.{domain}": (1 + h % 2, 20) for h in range(4) for domain in domains}
    counts |= {f"h{h}.spam.x": (18 + h % 2, 20) for h in range(6)}
    counts |= {"few.good0.x": (2, 2), "many.good1.x": (54, 60)}
    expected_verdicts = {
        "h0.good0.x": "allow",
        "few.good0.x": "allow",
        "many.good1.x": "block",
        "h0.spam.x": "block",
        "unseen.spam.x": "block",
        "unseen.unseen.z": "allow",
    }
    hosts = [*expected_verdicts, *["h0.spam.x"] * 50]
    pages_df = make_pages_df(spark, enumerate(f"http://{host}/" for host in hosts))
    actual = row_multiset(
        classify_urls(pages_df, make_outcomes_df(spark, counts)), "host", "verdict"
    )
    assert dict(actual.keys()) == expected_verdicts and actual.total() == 56


def test_shrinkage_estimates_approach_true_prior_accuracy(spark):
    rng = random.Random(4)
    true_shares = {f"h{i}.example.com": rng.betavariate(4, 12) for i in range(600)}
    counts = {
        host: (rng.binomialvariate(10, share), 10)
        for host, share in true_shares.items()
    }
    hosts_df = make_df(spark, zip(true_shares), host="string")
    estimates = compute_host_reputation(
        hosts_df, make_outcomes_df(spark, counts)
    ).collect()
    mse = fmean((row.bad_share - true_shares[row.host]) ** 2 for row in estimates)
    true_prior_mse = fmean(
        ((bad_count + 4) / 26 - true_shares[host]) ** 2
        for host, (bad_count, _) in counts.items()
    )
    assert mse < 1.05 * true_prior_mse
    assert (
        0.9
        < fmean(row.bad_share_bound <= true_shares[row.host] for row in estimates)
        < 0.99
    )


def test_beta_quantiles_match_closed_forms(spark):
    shapes_df = make_df(
        spark, [(7.0, 1.0), (1.0, 0.2), (1e9, 1e9)], a="double", b="double"
    )
    actual = [
        value for (value,) in shapes_df.select(beta_quantile("a", "b", 0.05)).collect()
    ]
    assert actual == pytest.approx(
        [0.05 ** (1 / 7), 1 - 0.95**5, 0.5 - 1.645 / 8e9**0.5], abs=1e-6
    )


def test_labels_pages_from_documents_with_matching_text(spark):
    documents_df = documents(
        spark, [(1, "a &\n b"), (2, "c"), (3, "c"), (4, "d"), (5, None), (6, "e")]
    )
    label_rows = [
        (1, 1, 0),
        (2, 1, 0),
        (3, 1, 1),
        (4, None, 0),
        (5, 0, 0),
        (None, 0, 0),
    ]
    labels_df = make_df(spark, label_rows, doc_id="bigint", quality="int", toxic="int")
    bodies = ["a &amp;<p>b", "c", "d", "e", ""]
    rows = [(body, f"<article><h1>Title</h1><p>{body}</article>") for body in bodies]
    pages_df = make_df(spark, [*rows, ("no page", None)], url="string", html="string")
    result_df = queries.label_pages(pages_df, documents_df, labels_df)
    assert dict(result_df.collect()) == {bodies[0]: False, "c": True, "d": None}


def test_empty_input_returns_no_rows(spark):
    assert not classify_urls(
        make_pages_df(spark, []), make_outcomes_df(spark, {"a.b": (1, 2)})
    ).collect()
