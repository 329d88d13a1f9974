"""Profiling reports on how preprocessing affects the train, validation and test partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from orderloom.learning.cleaning import LABEL
from orderloom.learning.features import (
    NUMERIC_FEATURES,
    QUANTILES,
    NumericFeatureStats,
    unpivot_categories,
    with_category_indices,
)
from orderloom.learning.splitting import PARTITIONS, TRAIN, filter_partitions
from orderloom.operators.metrics import predicted_class

# A value counts as clipped only if it is out of bounds by more than this tolerance.
_CLIP_TOLERANCE = 1e-9


def build_vocabulary_report(split_df: DataFrame) -> DataFrame:
    """Report each category's counts per partition and one-hot index (null if unseen in training)."""
    count_exprs = [
        expr(f"count_if(particao = '{name}') AS linhas_{name}") for name in PARTITIONS
    ]
    unpivoted_df = unpivot_categories(
        filter_partitions(split_df, *PARTITIONS), "particao"
    )
    counts_df = unpivoted_df.groupBy("coluna", "categoria").agg(*count_exprs)
    flagged_df = counts_df.withColumn("in_train", col(f"linhas_{TRAIN}") > 0)
    indexed_df = with_category_indices(flagged_df, "coluna", "in_train")
    index_expr = "if(in_train, posicao, NULL) AS posicao"
    return indexed_df.selectExpr(
        "coluna", "categoria", index_expr, *[f"linhas_{p}" for p in PARTITIONS]
    )


def build_clipping_report(
    split_df: DataFrame, numeric_stats: Sequence[NumericFeatureStats]
) -> DataFrame:
    """Report imputed and clipped counts and the resulting mean per partition and numeric feature."""
    feature_aggs = [
        struct(
            lit(s.atributo).alias("atributo"),
            count("*").alias("linhas"),
            count_if(isnull(s.atributo)).alias("imputados"),
            count_if(col(s.atributo) < s.limite_inferior - _CLIP_TOLERANCE).alias(
                "abaixo"
            ),
            count_if(col(s.atributo) > s.limite_superior + _CLIP_TOLERANCE).alias(
                "acima"
            ),
            avg(s.treated()).alias("media_tratada"),
        )
        for s in numeric_stats
    ]
    by_partition = filter_partitions(split_df, *PARTITIONS).groupBy("particao")
    return by_partition.agg(array(*feature_aggs).alias("all")).select(
        "particao", inline("all")
    )


def estimate_clipping_bounds(
    train_df: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate clipping bounds and medians within ``rank_error``, using single-pass sketches."""
    accuracy = round(1 / rank_error)
    quantile_exprs = ", ".join(
        f"struct('{feature}' AS atributo, count({feature}) AS valores, "
        f"percentile_approx(double({feature}), array{QUANTILES}, {accuracy}) AS found)"
        for feature in NUMERIC_FEATURES
    )
    estimates_df = train_df.selectExpr(f"array({quantile_exprs}) AS all").select(
        inline("all")
    )
    return estimates_df.selectExpr(
        "atributo",
        "valores",
        "found[0] AS limite_inferior",
        "found[1] AS mediana",
        "found[2] AS limite_superior",
    )


def build_baseline_report(split_df: DataFrame) -> DataFrame:
    """Report per-partition accuracy for a baseline that always predicts the training delay rate."""
    counts_df = (
        filter_partitions(split_df, *PARTITIONS)
        .groupBy("particao")
        .agg(count("*").alias("linhas"), F.sum(LABEL).alias("atrasados_reais"))
    )
    delay_rate = filter_partitions(split_df, TRAIN).agg(avg(LABEL)).scalar()
    return (
        counts_df.withColumn("probabilidade", delay_rate)
        .withColumn("previsao", predicted_class("probabilidade"))
        .selectExpr(
            "particao",
            "probabilidade",
            "previsao",
            "linhas",
            "atrasados_reais",
            "if(previsao = 1, atrasados_reais, linhas - atrasados_reais) / linhas AS acuracia",
        )
    )
