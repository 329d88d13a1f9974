"""The delivery-delay model and the constant baseline it is evaluated against."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, exp, lit, zeroifnull

from orderloom.functions.text import normalize_text
from orderloom.learning.cleaning import CATEGORICAL_COLUMNS, LABEL
from orderloom.learning.features import (
    NUMERIC_FEATURES,
    VOCABULARY,
    FeatureTransformer,
    position_of,
    with_features,
)
from orderloom.operators import metrics
from orderloom.operators.skew import lookup_join
from orderloom.runtime import run_concurrently, create_literal_df
from orderloom.sources.files import Location
from orderloom.sources.parquet import read_table, write_table
from orderloom.sources.tables import NEW_ORDERS, Table

PROBABILITY = "probabilidade_atraso"
INTERCEPT = "intercepto"
REGRESSION = "regressao_logistica"
BASELINE = "baseline_prior"

MODEL_FILE = "modelo.json"
COEFFICIENTS_SCHEMA = "termo string, coeficiente double, linhas_treino bigint"
# A saved model's vocabulary also holds the weight of each category.
CATEGORY_WEIGHTS = Table(VOCABULARY.name, {**VOCABULARY.types, "coeficiente": "double"})

METRICS = Table(
    "metricas.json",
    {
        "particao": "string",
        "modelo": "string",
        **dict.fromkeys(["linhas", "atrasados_reais", *metrics.CONFUSION], "bigint"),
        **dict.fromkeys([*metrics.RATIOS, "roc_auc"], "double"),
    },
)

SCORED_ORDERS = Table(
    "pedidos_pontuados",
    {
        "pedido_id": "string",
        "data_pedido": "date",
        **dict.fromkeys(CATEGORICAL_COLUMNS, "string"),
        PROBABILITY: "double",
        "previsao_atraso": "int",
    },
)


def build_logistic_regression(train_rows: int) -> LogisticRegression:
    """Build an L2-regularized logistic regression with an unpenalized intercept.

    The objective is the summed log loss plus half the sum of squared weights. Spark minimizes the
    mean loss, so the penalty is divided by the row count.
    """
    return LogisticRegression(
        labelCol=LABEL, regParam=1 / train_rows, standardization=False
    )


@dataclass(frozen=True)
class DelayModel:
    """A fitted transformer, the regression weights and the baseline delay rate.

    ``weights`` holds the intercept and numeric coefficients. Category weights are kept in a table.
    """

    transformer: FeatureTransformer
    weights: dict[str, float]
    category_weights: DataFrame
    delay_rate: float

    @classmethod
    def fit(
        cls, train_matrix: DataFrame, transformer: FeatureTransformer, folder: Location
    ) -> DelayModel:
        """Fit on the feature vectors, and save the model and its transformer to ``folder``."""
        spark = train_matrix.sparkSession
        train_df = train_matrix.withColumn("features", transformer.vector())
        lr_model, (delay_rate,) = run_concurrently(
            spark,
            lambda: build_logistic_regression(transformer.train_rows).fit(train_df),
            train_matrix.agg(avg(LABEL)).first,
        )
        coefficients = lr_model.coefficients.toArray()
        intercept_offset, centered_weights = _center_category_weights(
            coefficients, transformer.spans
        )
        numeric_weights = dict(zip(transformer.numeric_columns, coefficients.tolist()))
        weights = {INTERCEPT: lr_model.intercept + intercept_offset, **numeric_weights}
        join_keys = ["coluna", "posicao"]
        category_weights = transformer.vocabulary.join(
            spark.createDataFrame(centered_weights), join_keys
        )
        write_table(
            CATEGORY_WEIGHTS.conform(category_weights), folder / CATEGORY_WEIGHTS.name
        )
        transformer.save_statistics(folder)
        (folder / MODEL_FILE).write_json({"weights": weights, "delay_rate": delay_rate})
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Location) -> DelayModel:
        """Load a saved model from ``folder``."""
        metadata = (folder / MODEL_FILE).read_json()
        category_weights = read_table(folder, CATEGORY_WEIGHTS)
        return cls(
            FeatureTransformer.load(folder),
            metadata["weights"],
            category_weights,
            metadata["delay_rate"],
        )

    def coefficients(self) -> DataFrame:
        """Return each term's coefficient: the intercept, then the features in vector order."""
        terms = enumerate([INTERCEPT, *self.transformer.numeric_columns])
        numeric_weights_df = create_literal_df(
            self.category_weights.sparkSession,
            CATEGORY_WEIGHTS.ddl,
            [
                {"categoria": term, "posicao": i, "coeficiente": self.weights[term]}
                for i, term in terms
            ],
        )
        return (
            numeric_weights_df.unionByName(self.category_weights)
            .orderBy("coluna", "posicao")
            .selectExpr(
                "concat_ws('=', coluna, categoria) AS termo",
                "coeficiente",
                f"{self.transformer.train_rows}L AS linhas_treino",
            )
        )

    def with_probability(self, matrix: DataFrame) -> DataFrame:
        """Add the delay probability. Unseen categories contribute zero to the log-odds."""
        terms = [
            col(name) * self.weights[name] for name in self.transformer.numeric_columns
        ]
        joined_df = matrix
        for column in CATEGORICAL_COLUMNS:
            lookup_df = self.category_weights.filter(col("coluna") == column)
            lookup_df = lookup_df.selectExpr(
                f"posicao AS {position_of(column)}", f"coeficiente AS _{column}"
            )
            joined_df = lookup_join(
                joined_df,
                lookup_df,
                [position_of(column)],
                "left",
                NUMERIC_FEATURES,
                matrix,
            )
            terms.append(zeroifnull(f"_{column}"))
        probability = 1 / (1 + exp(-sum(terms, lit(self.weights[INTERCEPT]))))
        return joined_df.select(*matrix.columns, probability.alias(PROBABILITY))

    def predict(self, matrix: DataFrame) -> DataFrame:
        """Return each labelled order with its probability and predicted class, ``previsao``."""
        scored_df = self.with_probability(matrix)
        scored_df = scored_df.select("pedido_id", "data_pedido", LABEL, PROBABILITY)
        return scored_df.withColumn("previsao", metrics.predicted_class(PROBABILITY))

    def score(self, orders: DataFrame) -> DataFrame:
        """Score each unlabelled order independently, without rejecting any rows."""
        NEW_ORDERS.require_columns(orders.columns)
        normalized_df = orders.withColumns(
            {column: normalize_text(column) for column in CATEGORICAL_COLUMNS}
        )
        return (
            self.with_probability(
                self.transformer.transform(with_features(normalized_df))
            )
            .withColumn("previsao_atraso", metrics.predicted_class(PROBABILITY))
            .select(SCORED_ORDERS.columns)
        )

    def evaluate(self, matrix: DataFrame) -> DataFrame:
        """Compute classification metrics for the regression and the baseline on each partition."""
        score_exprs = {REGRESSION: col(PROBABILITY), BASELINE: lit(self.delay_rate)}
        wide_df = self.with_probability(matrix).withColumns(score_exprs)
        scored_df = wide_df.unpivot(
            ["particao", LABEL], list(score_exprs), "modelo", PROBABILITY
        )
        return (
            metrics.classification_metrics(
                scored_df, ["particao", "modelo"], PROBABILITY, LABEL
            )
            .selectExpr(
                "*", "positivos + negativos AS linhas", "positivos AS atrasados_reais"
            )
            .select(METRICS.columns)
        )


def _center_category_weights(
    coefficients: np.ndarray, spans: dict[str, range]
) -> tuple[float, pa.Table]:
    """Return the intercept offset and the category weights, mean-centered per feature.

    Every training row has one category per feature, so centering preserves the loss and minimizes
    the penalty. The optimizer converges slowly along this direction, which determines the score of
    unseen categories.
    """
    weights_by_column = {
        column: coefficients[span.start : span.stop] for column, span in spans.items()
    }
    tables = [
        pa.table(
            {
                "coluna": pa.repeat(column, len(weights)),
                "posicao": np.arange(len(weights), dtype=np.int32),
                "coeficiente": weights - weights.mean(),
            }
        )
        for column, weights in weights_by_column.items()
    ]
    return float(
        sum(weights.mean() for weights in weights_by_column.values())
    ), pa.concat_tables(tables)
