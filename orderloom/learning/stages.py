"""Persisted pipeline stages for the delay model, from raw ingestion to scoring new orders.

Each stage first verifies the files of all upstream stages, then writes its own outputs and a
manifest. Only the evaluation stage reads the test partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, isnull

from orderloom.errors import IntegrityError, QualityError
from orderloom.learning import cleaning
from orderloom.learning.cleaning import (
    CATEGORICAL_COLUMNS,
    CLEAN_ORDERS,
    LABEL,
    QUARANTINE,
)
from orderloom.learning.features import (
    MATRIX_TYPES,
    NUMERIC_TYPES,
    FeatureTransformer,
    with_features,
)
from orderloom.learning.model import METRICS, PROBABILITY, SCORED_ORDERS, DelayModel
from orderloom.learning.splitting import (
    EMBARGO,
    PARTITIONS,
    TEST,
    TRAIN,
    VALIDATION,
    TemporalSplit,
    filter_partitions,
)
from orderloom.operators.compare import checksum
from orderloom.runtime import run_concurrently
from orderloom.sources.csv import read_delivered_csv, write_csv
from orderloom.sources.files import Location
from orderloom.sources.parquet import read_table, write_table
from orderloom.sources.stages import Stage, StageChain
from orderloom.sources.tables import RAW_ORDERS, Table

INGESTION = "ingestao"
PREPROCESSING = "preprocessamento"
TRAINING = "treinamento"
EVALUATION = "avaliacao"
SCORING = "previsao"

# Maps each stage to its upstream dependency.
STAGES = {
    INGESTION: None,
    PREPROCESSING: INGESTION,
    TRAINING: PREPROCESSING,
    EVALUATION: TRAINING,
    SCORING: TRAINING,
}

# Clean and quarantined rows are two partitions of one table, so that one job writes both.
TRIAGE = Table(
    "triagem",
    {
        **CLEAN_ORDERS.types,
        "rejeitada": f"struct<{QUARANTINE.ddl}>",
        "aceita": "boolean",
    },
)

_ORDER = {"pedido_id": "string", "data_pedido": "date"}
MATRIX = Table("matriz", {**_ORDER, "particao": "string", **MATRIX_TYPES, LABEL: "int"})
PREDICTIONS = Table(
    "previsoes_teste",
    {**_ORDER, LABEL: "int", PROBABILITY: "double", "previsao": "int"},
)
ONE_HOT_MATRIX = Table(
    MATRIX.name,
    {
        "pedido_id": "string",
        "particao": "string",
        **NUMERIC_TYPES,
        **{f"{column}_onehot": "array<int>" for column in CATEGORICAL_COLUMNS},
        LABEL: "int",
    },
)

# Manifest key that lets a stage with external input detect rows it has already processed.
INPUT_CHECKSUM = "soma_da_entrada"

QUALITY_FILE = "qualidade.json"
COLUMNS_FILE = "colunas.json"


class LearningStages:
    """Pipeline stages stored under ``root``. Rerunning a stage invalidates downstream stages."""

    def __init__(self, root: Location) -> None:
        self._spark = root.spark
        self.chain = StageChain(root, STAGES)

    def ingest(self, raw_df: DataFrame, source: Location | None = None) -> Stage:
        """Write the raw orders unchanged as a snapshot that replaces the previous one.

        The snapshot is committed only if its row count matches the input. ``source`` is the input
        file or folder; downstream stages fail verification if it later changes.
        """
        RAW_ORDERS.require_columns(raw_df.columns)
        with self.chain.build(INGESTION) as (stage, _):
            # Hash the source first, so that a change during ingestion is detected later.
            if source is not None:
                stage.record_source(source)
            written = write_table(
                raw_df, stage.folder / RAW_ORDERS.name, input_checksum(raw_df)
            )
            if (row_count := written.rows.count()) != written.count:
                raise IntegrityError(
                    f"{row_count} of the source's {written.count} rows were stored"
                )
            stage.facts.update(written.metrics, linhas=row_count)
        return stage

    def preprocess(self) -> Stage:
        """Clean and split the snapshot, fit the transformer on train, and write the matrices."""
        with self.chain.build(PREPROCESSING) as (stage, upstream):
            quality = _write_triage(
                read_table(upstream[INGESTION].folder, RAW_ORDERS), stage.folder
            )
            clean_df = read_clean_orders(stage)
            split = TemporalSplit.fit(clean_df)
            orders_df = split.assign(clean_df)
            train_df = with_features(orders_df.filter(split.is_in(TRAIN)))
            transformer, _ = run_concurrently(
                self._spark,
                lambda: FeatureTransformer.fit(
                    train_df, split.sizes[TRAIN], stage.folder
                ),
                lambda: write_table(
                    orders_df.filter(split.is_in(EMBARGO)), stage.folder / EMBARGO
                ),
            )
            _write_matrix(
                filter_partitions(orders_df, *PARTITIONS), transformer, stage.folder
            )
            columns = {
                "numericas": transformer.numeric_columns,
                "vocabulario": transformer.sizes,
            }
            (stage.folder / COLUMNS_FILE).write_json(
                columns | {"total": transformer.width}
            )
            (stage.folder / QUALITY_FILE).write_json(
                quality | {"divisao": split.as_document()}
            )
        return stage

    def train(self) -> Stage:
        """Fit the regression and the baseline on train, and evaluate both on validation."""
        with self.chain.build(TRAINING) as (stage, upstream):
            preprocessing_folder = upstream[PREPROCESSING].folder
            matrix_df = read_table(preprocessing_folder, MATRIX)
            transformer = FeatureTransformer.load(preprocessing_folder)
            model = DelayModel.fit(
                filter_partitions(matrix_df, TRAIN), transformer, stage.folder
            )
            _write_metrics(
                model, filter_partitions(matrix_df, VALIDATION), stage.folder
            )
        return stage

    def evaluate(self) -> Stage:
        """Evaluate the saved model on validation and test, and write the test predictions."""
        with self.chain.build(EVALUATION) as (stage, upstream):
            model = DelayModel.load(upstream[TRAINING].folder)
            matrix_df = read_table(upstream[PREPROCESSING].folder, MATRIX)
            predictions_df = model.predict(filter_partitions(matrix_df, TEST))
            run_concurrently(
                self._spark,
                lambda: _write_metrics(
                    model, filter_partitions(matrix_df, VALIDATION, TEST), stage.folder
                ),
                lambda: write_csv(predictions_df, stage.folder / PREDICTIONS.name),
            )
        return stage

    def score(self, orders_df: DataFrame) -> Stage:
        """Score unlabelled orders with the saved model and write them."""
        with self.chain.build(SCORING) as (stage, upstream):
            scored_df = DelayModel.load(upstream[TRAINING].folder).score(orders_df)
            written, checksum_row = run_concurrently(
                self._spark,
                lambda: write_table(scored_df, stage.folder / SCORED_ORDERS.name),
                orders_df.agg(input_checksum(orders_df)).first,
            )
            stage.facts.update(checksum_row.asDict(), linhas=written.count)
        return stage

    def model(self) -> DelayModel:
        """Load the saved model after verifying the training stage and its upstream stages."""
        return DelayModel.load(self.chain.open(TRAINING)[TRAINING].folder)


def input_checksum(df: DataFrame) -> Column:
    """Return the checksum aggregate that a stage records as ``INPUT_CHECKSUM``."""
    return checksum(df.columns).alias(INPUT_CHECKSUM)


def read_raw_csv(source: Location, splittable: bool = False) -> DataFrame:
    """Read raw orders from CSV with the expected header. Empty fields are null, even if quoted."""
    return read_delivered_csv(source, RAW_ORDERS, splittable).replace("", None)


def read_clean_orders(preprocessing: Stage) -> DataFrame:
    """Read the clean orders written by the preprocessing stage."""
    return (
        read_table(preprocessing.folder, TRIAGE)
        .filter("aceita")
        .select(CLEAN_ORDERS.columns)
    )


def read_quarantined_rows(preprocessing: Stage) -> DataFrame:
    """Read the raw rows quarantined during preprocessing, with their rejection reasons."""
    return (
        read_table(preprocessing.folder, TRIAGE)
        .filter("NOT aceita")
        .select("rejeitada.*")
    )


def read_one_hot_matrix(preprocessing: Stage) -> DataFrame:
    """Read the feature matrices with categorical columns one-hot encoded, for other tools."""
    transformer = FeatureTransformer.load(preprocessing.folder)
    encoded = {
        f"{column}_onehot": transformer.one_hot(column)
        for column in CATEGORICAL_COLUMNS
    }
    matrix_df = read_table(preprocessing.folder, MATRIX)
    return matrix_df.withColumns(encoded).select(ONE_HOT_MATRIX.columns)


def label_counts(stage: Stage) -> tuple[int, int]:
    """Return the total and late counts of a stage's raw rows, clean orders or training orders."""
    if stage.facts["etapa"] == TRAINING:
        model = DelayModel.load(stage.folder)
        return model.transformer.train_rows, round(
            model.delay_rate * model.transformer.train_rows
        )
    is_raw = stage.facts["etapa"] == INGESTION
    df = read_table(stage.folder, RAW_ORDERS) if is_raw else read_clean_orders(stage)
    return tuple(df.selectExpr("count(1)", f"count_if(string({LABEL}) = '1')").first())


def _write_triage(raw_df: DataFrame, folder: Location) -> dict[str, int]:
    df = cleaning.validate_orders(raw_df).withColumn("aceita", isnull("rejeitada"))
    # Sort by date so that a scan of one temporal split skips the Parquet pages of the others.
    sorted_df = df.sortWithinPartitions("aceita", "data_pedido")
    counts = cleaning.quality_counts()
    return write_table(
        sorted_df, folder / TRIAGE.name, *counts, partition_by=["aceita"]
    ).metrics


def _write_matrix(
    orders_df: DataFrame, transformer: FeatureTransformer, folder: Location
) -> None:
    matrix_df = transformer.transform(with_features(orders_df)).select(MATRIX.columns)
    n_non_finite = count_if(~transformer.is_finite()).alias("unusable")
    written = write_table(
        matrix_df, folder / MATRIX.name, n_non_finite, partition_by=["particao"]
    )
    if count := written.metrics["unusable"]:
        raise QualityError(
            f"{count} rows of the matrix hold a value that is not finite"
        )


def _write_metrics(model: DelayModel, matrix_df: DataFrame, folder: Location) -> None:
    rows = sorted(model.evaluate(matrix_df).collect())
    (folder / METRICS.name).write_json([row.asDict() for row in rows])
