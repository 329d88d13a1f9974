"""Per-group binary classification metrics. Label 1 is the positive class."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when, zeroifnull

from orderloom.functions.money import sum_columns
from orderloom.operators.ordered import (
    SLICE,
    preceding_rows_window,
    with_bucket,
    with_slice,
)
from orderloom.operators.selection import unpivot_numeric_columns
from orderloom.operators.skew import quantile_boundaries_sql, profile_skew
from orderloom.runtime import create_literal_df

THRESHOLD = 0.5

# Maps each confusion matrix cell to its (actual, predicted) class.
CONFUSION = {"vn": (0, 0), "fp": (0, 1), "fn": (1, 0), "vp": (1, 1)}

_RECALL = "try_divide(vp, vp + fn)"
_SPECIFICITY = "try_divide(vn, vn + fp)"
RATIOS = {
    "acuracia": "try_divide(vp + vn, vn + fp + fn + vp)",
    "acuracia_balanceada": f"coalesce(({_RECALL} + {_SPECIFICITY}) / 2, {_RECALL}, {_SPECIFICITY})",
    "precisao": "try_divide(vp, vp + fp)",
    "recall": _RECALL,
    "f1": "try_divide(2 * vp, 2 * vp + fp + fn)",
}

# With a quantile error of a quarter of a bin, no bin holds more than 1.5 / 512 of the rows.
_AUC_BINS = 512


def predicted_class(probability_col: str) -> Column:
    """Return 1 if the probability is at least ``THRESHOLD``, otherwise 0."""
    return (col(probability_col) >= THRESHOLD).cast("int")


def threshold_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], probability_col: str, label: str
) -> DataFrame:
    """Compute confusion matrix counts, accuracy, balanced accuracy, precision, recall and F1.

    A ratio with a zero denominator is 0. Balanced accuracy averages over the classes present.
    """
    count_exprs = [
        expr(f"count_if({label} = {actual} AND _predicted = {predicted}) AS {name}")
        for name, (actual, predicted) in CONFUSION.items()
    ]
    predictions_df = scored_df.withColumn(
        "_predicted", predicted_class(probability_col)
    )
    return _with_ratios(predictions_df.groupBy(*group_cols).agg(*count_exprs))


def classification_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], probability_col: str, label: str
) -> DataFrame:
    """Compute the ``threshold_metrics`` and ``roc_auc`` columns from a shared aggregation."""
    counts_df = _sliced_score_counts(scored_df, group_cols, probability_col, label)
    prediction = predicted_class(probability_col)
    confusion_exprs = {
        name: when(prediction == predicted, col("positivos" if actual else "negativos"))
        for name, (actual, predicted) in CONFUSION.items()
    }
    return _with_ratios(
        _auc_from_slices(
            counts_df.withColumns(confusion_exprs), group_cols, probability_col
        )
    )


def roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str, label: str
) -> DataFrame:
    """Compute exact ROC-AUC, the fraction of correctly ranked positive-negative pairs.

    Pairs are never materialized: rows are counted per distinct score, then aggregated by slice and
    by group. Ties count as half, null scores are ignored, and a single-class group yields null.
    """
    return _auc_from_slices(
        _sliced_score_counts(scored_df, group_cols, score_col, label),
        group_cols,
        score_col,
    )


def roc_auc_by_column(
    rows: DataFrame, score_cols: Sequence[str], label: str
) -> DataFrame:
    """Compute the exact ROC-AUC of each score column, one row per column (``atributo``)."""
    auc_df = roc_auc(
        unpivot_numeric_columns(rows, score_cols, [label]), ["atributo"], "valor", label
    )
    return _include_null_score_columns(auc_df, score_cols)


def approximate_roc_auc_by_column(
    rows: DataFrame, score_cols: Sequence[str], label: str
) -> DataFrame:
    """Approximate the ROC-AUC of each score column to within 0.003, shuffling only bin counts.

    Bin edges come from per-class quantiles, so outliers and class imbalance do not reduce
    resolution. Each edge value gets its own bin, so heavily tied scores are handled exactly. Only
    pairs in the same bin between two edges are approximated, by treating them as ties.
    """
    scores_df = rows.selectExpr(
        label, *[f"{score_col} + 0D AS {score_col}" for score_col in score_cols]
    )
    quantile_exprs = [
        expr(quantile_boundaries_sql(score_col, _AUC_BINS)).alias(score_col)
        for score_col in score_cols
    ]
    class_quantiles = scores_df.groupBy(col(label) == 1).agg(*quantile_exprs).collect()
    for score_col in score_cols:
        edges = {
            edge for quantiles in class_quantiles for edge in quantiles[score_col] or []
        }
        edges |= {math.nextafter(edge, math.inf) for edge in edges}
        scores_df = with_bucket(scores_df, score_col, edges, "_bin").drop(score_col)
        scores_df = scores_df.withColumnRenamed("_bin", score_col)
    binned_df = unpivot_numeric_columns(scores_df, score_cols, [label]).filter(
        "valor IS NOT NULL"
    )
    totals_df = _merge_score_counts(
        _count_tied_scores(binned_df, ["atributo", "valor"], label),
        ["atributo"],
        "valor",
    )
    return _include_null_score_columns(_with_roc_auc(totals_df), score_cols)


def _with_ratios(confusion_df: DataFrame) -> DataFrame:
    ratio_exprs = [f"coalesce({ratio}, 0D) AS {name}" for name, ratio in RATIOS.items()]
    return confusion_df.selectExpr("*", *ratio_exprs)


def _sliced_score_counts(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str, label: str
) -> DataFrame:
    non_null_df = scored_df.filter(col(score_col).isNotNull())
    counts_df = _count_tied_scores(non_null_df, [*group_cols, score_col], label)
    return with_slice(counts_df, score_col, profile_skew(non_null_df, order=score_col))


def _auc_from_slices(
    counts_df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    slice_totals_df = _merge_score_counts(counts_df, [*group_cols, SLICE], score_col)
    return _with_roc_auc(_merge_score_counts(slice_totals_df, group_cols, SLICE))


def _count_tied_scores(
    rows: DataFrame, group_cols: Sequence[str], label: str
) -> DataFrame:
    """Count each class per score. A pair adds 1 to ``points`` if tied, 2 if ranked correctly."""
    counts_df = rows.groupBy(*group_cols).agg(
        count_if(col(label) == 1).alias("positivos"),
        count_if(col(label) == 0).alias("negativos"),
    )
    return counts_df.withColumn("points", _pairs(col("negativos")))


def _merge_score_counts(
    counts_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Sum the counts per group, adding 2 points per positive for each lower-ranked negative."""
    preceding_negatives = zeroifnull(
        F.sum("negativos").over(preceding_rows_window(group_cols, order_col))
    )
    return (
        counts_df.withColumn("points", col("points") + _pairs(2 * preceding_negatives))
        .groupBy(*group_cols)
        .agg(*sum_columns(*counts_df.drop(*group_cols, order_col).columns))
    )


def _pairs(negative_count: Column) -> Column:
    # The pair count overflows a 64-bit integer at a few billion rows.
    return col("positivos").cast("decimal(19, 0)") * negative_count


def _with_roc_auc(totals_df: DataFrame) -> DataFrame:
    auc = expr("try_divide(double(points), 2D * positivos * negativos)")
    return totals_df.withColumn("roc_auc", auc).drop("points")


def _include_null_score_columns(
    auc_df: DataFrame, score_cols: Sequence[str]
) -> DataFrame:
    """Add a row with zero counts for each all-null score column."""
    names_df = create_literal_df(
        auc_df.sparkSession, "atributo string", [{"atributo": c} for c in score_cols]
    )
    return names_df.join(auc_df, "atributo", "left").fillna(
        0, ["positivos", "negativos"]
    )
