"""Filter URLs by host reputation, estimated from labelled pages.

A host's share of bad pages has a beta prior centred on that of its registered domain, the domain's
on that of its public suffix, and the suffix's on the global share. The prior strength at each level
is estimated from the labels (empirical Bayes). This shrinkage keeps a couple of bad pages from
blocking a host, while an unseen host inherits the reputation of its domain.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, expr, lit, reflect, when

from orderloom.errors import InvalidArgument
from orderloom.llm import urls
from orderloom.operators.skew import lookup_join
from orderloom.runtime import with_columns_evaluated_once
from orderloom.sources.files import create_scratch_folder
from orderloom.sources.parquet import WriteResult, materialize, write_table

LEVELS = ("site", "domain", "suffix")

# Prior strength as a pseudo-count of pages. The default applies when there are too few labels.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

_BISECTION_STEPS = 24


@dataclass(frozen=True)
class ReputationPolicy:
    """Block a host if its share of bad pages exceeds ``max_bad_share`` at the given confidence."""

    max_bad_share: float = 0.5
    confidence: float = 0.95
    public_suffixes: Collection[str] = urls.PUBLIC_SUFFIXES

    def __post_init__(self) -> None:
        if not (0 < self.max_bad_share < 1 and 0 < self.confidence < 1):
            raise InvalidArgument("max_bad_share and confidence lie between 0 and 1")


def classify_urls(
    pages: DataFrame,
    page_labels: DataFrame,
    rules: Sequence[urls.UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Classify each row of ``pages`` by the longest matching rule, falling back to reputation.

    ``page_labels`` has a ``url`` and a boolean ``is_bad`` per labelled page. Returns ``page_id``,
    ``host``, ``path``, ``rule``, ``verdict`` and the columns of ``compute_host_reputation``. A null
    or malformed URL has an empty host and path, and the empty host is scored like any other. Ids
    may be null or duplicated; other columns are ignored.
    """
    url = col("url").cast("string")
    parsed = pages.select(
        "page_id",
        urls.extract_host(url).alias("host"),
        urls.extract_path(url).alias("path"),
    )
    reputation = materialize(
        compute_host_reputation(parsed, page_labels, policy), "host-reputation"
    )
    rule = urls.match_longest_rule(col("host"), col("path"), rules)
    is_bad = col("bad_share_bound") > policy.max_bad_share
    verdict = coalesce(rule["verdict"], when(is_bad, urls.BLOCK).otherwise(urls.ALLOW))
    return lookup_join(
        parsed, reputation, ["host"], "inner", ["page_id", "path"]
    ).select(
        *parsed.columns,
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        *reputation.columns[1:],
    )


def compute_host_reputation(
    hosts: DataFrame,
    page_labels: DataFrame,
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Return the posterior mean ``bad_share`` and its lower credible bound per distinct ``host``.

    Each label row counts once, unless ``is_bad`` is null. With no labels, every share is 0.5.
    """
    counts = _rollup_label_counts(page_labels, policy)
    totals = [table.metrics for table in counts]
    n_pages = totals[0]["pages"]
    n_bad = totals[0]["bad"]
    root = {
        "groups": 1,
        "fit": n_bad**2 / max(n_pages, 1),
        "lumps": totals[-1]["mass"] / max(n_pages, 1),
    }
    strengths = [
        _estimate_prior_strength(level, parent)
        for level, parent in zip(totals, [*totals[1:], root])
    ]

    distinct_hosts = df = materialize(
        _with_host_levels(hosts.select("host").distinct(), policy), "hosts"
    )
    for level, table in zip(LEVELS, counts):
        level_counts = table.rows.selectExpr(
            level, f"pages AS {level}_pages", f"bad AS {level}_bad"
        )
        df = lookup_join(
            df, level_counts, [level], "left", ["host"], shaped_like=distinct_hosts
        )

    # A group's prior uses its parent's counts minus its own, to avoid double-counting pages.
    prior_mean = lit((n_bad + 1) / (n_pages + 2))
    for child, parent, strength in reversed(
        list(zip(LEVELS, LEVELS[1:], strengths[1:]))
    ):
        sibling_bad, sibling_pages = (
            expr(f"{parent}_{n} - {child}_{n}") for n in ("bad", "pages")
        )
        prior_mean = (sibling_bad + strength * prior_mean) / (sibling_pages + strength)
    posterior = {
        "alpha": col("site_bad") + strengths[0] * prior_mean,
        "beta": expr("site_pages - site_bad") + strengths[0] * (1 - prior_mean),
    }
    return with_columns_evaluated_once(df.fillna(0), posterior).select(
        "host",
        col("domain").alias("registered_domain"),
        col("site_pages").alias("labelled_pages"),
        expr("alpha / (alpha + beta) AS bad_share"),
        beta_quantile("alpha", "beta", 1 - policy.confidence).alias("bad_share_bound"),
    )


def beta_quantile(alpha: str, beta: str, probability: float) -> Column:
    """Compute a beta quantile by bisection on the Commons Math CDF bundled with Spark."""

    def bisect_step(low: Column, step: Column) -> Column:
        method = lit("org.apache.commons.math3.special.Beta"), lit("regularizedBeta")
        cdf = reflect(*method, low + step, col(alpha), col(beta)).cast("double")
        return when(cdf < probability, low + step).otherwise(low)

    steps = lit([0.5**power for power in range(1, _BISECTION_STEPS + 1)])
    return aggregate(steps, lit(0.0), bisect_step)


def _with_host_levels(hosts: DataFrame, policy: ReputationPolicy) -> DataFrame:
    domain, suffix = urls.extract_domain_and_suffix(col("site"), policy.public_suffixes)
    sites = hosts.withColumn("site", urls.normalize_host(col("host")))
    return sites.withColumns({"domain": domain, "suffix": suffix})


def _rollup_label_counts(
    page_labels: DataFrame, policy: ReputationPolicy
) -> list[WriteResult]:
    """Roll up labelled and bad page counts level by level, collecting their moments as metrics."""
    labelled = page_labels.filter("is_bad IS NOT NULL").select(
        urls.extract_host(col("url").cast("string")).alias("host"),
        lit(1).alias("pages"),
        col("is_bad").cast("int").alias("bad"),
    )
    moments = {
        "groups": "1",
        "pages": "pages",
        "bad": "bad",
        "fit": "pow(bad, 2) / pages",
        "mass": "pow(pages, 2)",
        "lumps": "children_mass / pages",
    }
    metrics = [
        expr(f"coalesce(sum({term}), 0) AS {name}") for name, term in moments.items()
    ]
    folder = create_scratch_folder(page_labels.sparkSession, "outcomes")
    df = _with_host_levels(labelled, policy)
    counts = []
    for depth, level in enumerate(LEVELS):
        level_counts = df.groupBy(*LEVELS[depth:]).agg(
            F.sum("pages").alias("pages"),
            F.sum("bad").alias("bad"),
            F.sum(F.pow("pages", 2)).alias("children_mass"),
        )
        counts.append(write_table(level_counts, folder / level, *metrics))
        df = counts[-1].rows
    return counts


def _estimate_prior_strength(
    level: dict[str, float], parent: dict[str, float]
) -> float:
    """Estimate the beta-binomial prior strength, in pages, with the ANOVA moment estimator."""
    between_dof = level["groups"] - parent["groups"]
    within_dof = level["pages"] - level["groups"]
    if between_dof < 1 or within_dof < 1:
        return DEFAULT_STRENGTH
    ms_between = (level["fit"] - parent["fit"]) / between_dof
    ms_within = (level["bad"] - level["fit"]) / within_dof
    if ms_between <= ms_within:
        return MAX_STRENGTH
    effective_size = (level["pages"] - parent["lumps"]) / between_dof
    return min(
        max(effective_size * ms_within / (ms_between - ms_within), MIN_STRENGTH),
        MAX_STRENGTH,
    )
