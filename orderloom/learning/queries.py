"""Predefined queries on the delay model and its data, over a folder of Parquet tables.

If a split or fit fails a data quality check, the query logs the reason and returns no rows.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from orderloom.learning import cleaning, profiles, stages
from orderloom.learning.cleaning import CATEGORICAL_COLUMNS, LABEL
from orderloom.learning.estimator import build_delay_pipeline
from orderloom.learning.features import (
    CLIP_QUANTILES,
    FEATURES,
    NUMERIC_FEATURES,
    fit_numeric_stats,
    with_features,
)
from orderloom.learning.model import (
    COEFFICIENTS_SCHEMA,
    METRICS,
    PROBABILITY,
    SCORED_ORDERS,
    DelayModel,
)
from orderloom.learning.splitting import (
    TRAIN,
    VALIDATION,
    TemporalSplit,
    filter_partitions,
)
from orderloom.operators import metrics
from orderloom.operators.ordered import rank_top_n
from orderloom.plans.learning import LearningPipeline
from orderloom.runtime import run_concurrently, empty_on_quality_error, union_all
from orderloom.sources.csv import read_csv
from orderloom.sources.files import Location, create_scratch_folder, temporary_folder
from orderloom.sources.parquet import materialize, read_table, write_table
from orderloom.sources.stages import FILE_REPORT
from orderloom.sources.tables import NEW_ORDERS, RAW_ORDERS, Table

EXAMPLE_ORDERS = 5
CLIPPING_VARIANTS = {"padrao": CLIP_QUANTILES, "estreito": (0.05, 0.95)}

_VARIANT_SCORES = Table(
    "ajustes",
    {
        **dict.fromkeys(["ajuste", "pedido_id"], "string"),
        **dict.fromkeys([*NUMERIC_FEATURES, PROBABILITY], "double"),
        "previsao_atraso": "int",
    },
)

_NUMERIC_STATS_SCHEMA = (
    "atributo string, ausentes bigint, limite_inferior double, limite_superior double, "
    "mediana double, media double, desvio double"
)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean, typed orders, sorted by date and id."""
    with temporary_folder(spark, "unsorted-orders") as folder:
        orders = write_table(_load_clean_orders(spark, data_dir), folder).rows
        return materialize(orders.orderBy("data_pedido", "pedido_id"), "clean-orders")


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the invalid and conflicting raw orders with all their rejection reasons."""
    return materialize(
        cleaning.quarantine(RAW_ORDERS.read(spark, data_dir)), "quarantine"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data quality counts as JSON and return them."""
    report_df = cleaning.validate_orders(RAW_ORDERS.read(spark, data_dir)).agg(
        *cleaning.quality_counts()
    )
    report_file = create_scratch_folder(spark, "quality-report") / stages.QUALITY_FILE
    report_file.write_json(report_df.first().asDict())
    return report_file.scan_json(report_df.schema.toDDL())


def reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined orders per rejection reason, in total and where it is the only reason."""
    return cleaning.count_rejection_reasons(
        cleaning.quarantine(RAW_ORDERS.read(spark, data_dir))
    )


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order ids, classified as redundant copies or conflicting versions."""
    return cleaning.find_duplicate_ids(RAW_ORDERS.read(spark, data_dir))


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw spelling of a channel or region with its normalized category and counts."""
    historical_orders = RAW_ORDERS.read(spark, data_dir)
    new_orders = NEW_ORDERS.read(spark, data_dir)
    return cleaning.profile_category_spellings(historical_orders, new_orders)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untransformed model features of each clean order."""
    return with_features(_load_clean_orders(spark, data_dir)).select(
        "pedido_id", *FEATURES
    )


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest clean orders without labels, as sample input for scoring."""
    unlabelled_df = _load_clean_orders(spark, data_dir).select(NEW_ORDERS.columns)
    latest_df = rank_top_n(
        unlabelled_df, EXAMPLE_ORDERS, desc("data_pedido"), desc("pedido_id")
    )
    return latest_df.select("pedido_id", "posicao", *NEW_ORDERS.columns[1:])


@empty_on_quality_error(
    "pedido_id string, data_pedido date, rotulo_disponivel date, particao string"
)
def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train, validation, test and embargo sets, and return each order's partition."""
    _, orders = _split_orders(spark, data_dir, *cleaning.CLEAN_ORDERS.columns)
    write_result = write_table(
        orders, create_scratch_folder(spark, "partitions"), partition_by=["particao"]
    )
    return write_result.rows.select(
        "pedido_id", "data_pedido", "rotulo_disponivel", "particao"
    )


@empty_on_quality_error(
    "particao string, linhas bigint, dias bigint, atrasados bigint, inicio date, fim date, "
    "corte_validacao date, corte_teste date"
)
def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every order is assigned exactly once, then summarize each partition."""
    split, orders = _split_orders(spark, data_dir, "pedido_id")
    split.require_cover(orders)
    return split.report(orders)


@empty_on_quality_error(_NUMERIC_STATS_SCHEMA)
def fit_numeric_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each numeric feature's bounds, median, mean and stddev on the training set."""
    _, orders = _split_orders(spark, data_dir, *NUMERIC_FEATURES)
    stats_file = create_scratch_folder(spark, "numeric-scales") / "escalas.json"
    stats_file.write_json(
        [asdict(stats) for stats in fit_numeric_stats(filter_partitions(orders, TRAIN))]
    )
    return stats_file.scan_json(_NUMERIC_STATS_SCHEMA)


@empty_on_quality_error(
    "atributo string, valores bigint, limite_inferior double, mediana double, "
    "limite_superior double"
)
def approximate_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training set's clipping bounds and medians in a single pass."""
    _, orders = _split_orders(spark, data_dir, *NUMERIC_FEATURES)
    return profiles.estimate_clipping_bounds(filter_partitions(orders, TRAIN))


@empty_on_quality_error(
    "coluna string, categoria string, posicao int, linhas_treino bigint, linhas_validacao bigint, "
    "linhas_teste bigint"
)
def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot training vocabulary, plus unseen categories from validation and test."""
    _, orders = _split_orders(spark, data_dir, *CATEGORICAL_COLUMNS)
    return profiles.build_vocabulary_report(orders)


@empty_on_quality_error(
    "particao string, atributo string, linhas bigint, imputados bigint, abaixo bigint, "
    "acima bigint, media_tratada double"
)
def clip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values clipped or imputed in each partition using the training statistics."""
    _, orders = _split_orders(spark, data_dir, *NUMERIC_FEATURES)
    return profiles.build_clipping_report(
        orders, fit_numeric_stats(filter_partitions(orders, TRAIN))
    )


@empty_on_quality_error(
    "particao string, probabilidade double, previsao int, linhas bigint, atrasados_reais bigint, "
    "acuracia double"
)
def baseline_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline accuracy of always predicting the training delay rate."""
    _, orders = _split_orders(spark, data_dir)
    return profiles.build_baseline_report(orders)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of each numeric feature as a univariate predictor of delay."""
    return metrics.roc_auc_by_column(
        _materialize_clean_orders(spark, data_dir, *NUMERIC_FEATURES, LABEL),
        NUMERIC_FEATURES,
        LABEL,
    )


def approximate_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC-AUC of each numeric feature without ranking its values."""
    orders = _materialize_clean_orders(spark, data_dir, *NUMERIC_FEATURES, LABEL)
    return metrics.approximate_roc_auc_by_column(orders, NUMERIC_FEATURES, LABEL)


@empty_on_quality_error(stages.ONE_HOT_MATRIX.ddl)
def preprocess_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and preprocessing, and return the train, validation and test matrices."""
    return stages.read_one_hot_matrix(
        _create_flow(spark, data_dir).run_through(stages.PREPROCESSING)
    )


@empty_on_quality_error(COEFFICIENTS_SCHEMA)
def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the delay model, and return its coefficients."""
    return DelayModel.load(
        _run_through_stage(spark, data_dir, stages.TRAINING)
    ).coefficients()


@empty_on_quality_error(_VARIANT_SCORES.ddl)
def estimator_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a pipeline per clipping variant; score the validation set with each."""
    split, orders = _split_orders(spark, data_dir, *NEW_ORDERS.columns)

    def fit_and_score(variant: str) -> DataFrame:
        model_path = create_scratch_folder(spark, f"pipeline-{variant}").path
        build_delay_pipeline(split.sizes[TRAIN], CLIPPING_VARIANTS[variant]).fit(
            filter_partitions(orders, TRAIN)
        ).save(model_path)
        return (
            PipelineModel.load(model_path)
            .transform(filter_partitions(orders, VALIDATION))
            .withColumns(
                {"ajuste": lit(variant), PROBABILITY: vector_to_array("probability")[1]}
            )
            .withColumn("previsao_atraso", metrics.predicted_class(PROBABILITY))
            .select(_VARIANT_SCORES.columns)
        )

    return union_all(
        run_concurrently(
            spark, *[partial(fit_and_score, variant) for variant in CLIPPING_VARIANTS]
        )
    )


@empty_on_quality_error(METRICS.ddl)
def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and test metrics for the saved model and the baseline."""
    folder = _run_through_stage(spark, data_dir, stages.EVALUATION)
    return (folder / METRICS.name).scan_json(METRICS.ddl)


@empty_on_quality_error(stages.PREDICTIONS.ddl)
def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability, predicted class and true label of every test order."""
    folder = _run_through_stage(spark, data_dir, stages.EVALUATION)
    return read_csv(folder / stages.PREDICTIONS.name, stages.PREDICTIONS)


@empty_on_quality_error(SCORED_ORDERS.ddl)
def score_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled orders with the saved model, including those with missing values."""
    pipeline = _create_flow(spark, data_dir, NEW_ORDERS.read(spark, data_dir))
    return read_table(pipeline.run_through(stages.SCORING).folder, SCORED_ORDERS)


@empty_on_quality_error(FILE_REPORT.ddl)
def stage_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the checksum of every file, from the evaluation stage back to the raw input."""
    pipeline = _create_flow(spark, data_dir)
    pipeline.run_through(stages.EVALUATION)
    return pipeline.stages.chain.file_report(stages.EVALUATION)


def _load_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(RAW_ORDERS.read(spark, data_dir))


def _materialize_clean_orders(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the given columns so that multi-pass queries clean the orders only once."""
    return materialize(
        with_features(_load_clean_orders(spark, data_dir)).select(*columns),
        "order-features",
    )


def _split_orders(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[TemporalSplit, DataFrame]:
    orders = _materialize_clean_orders(
        spark, data_dir, *dict.fromkeys([*columns, "data_pedido", LABEL])
    )
    split = TemporalSplit.fit(orders)
    return split, split.assign(orders)


def _create_flow(
    spark: SparkSession, data_dir: str, new_orders: DataFrame | None = None
) -> LearningPipeline:
    source = Location(spark, RAW_ORDERS.path_in(data_dir))
    raw_orders = RAW_ORDERS.read_path(spark, source.path)
    return LearningPipeline(
        create_scratch_folder(spark, "delay-model"), raw_orders, new_orders, source
    )


def _run_through_stage(spark: SparkSession, data_dir: str, stage: str) -> Location:
    return _create_flow(spark, data_dir).run_through(stage).folder
