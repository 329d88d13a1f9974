"""Order feature engineering and preprocessing, fitted on the training set only."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from itertools import accumulate, pairwise, starmap

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    isnull,
    lit,
    substring,
    try_divide,
    weekday,
)
from pyspark.sql.types import StructType

from orderloom.errors import InvalidArgument, QualityError
from orderloom.functions.numbers import clip, is_finite, nan_to_null
from orderloom.learning.cleaning import CATEGORICAL_COLUMNS
from orderloom.operators.ordered import count_before, with_running_aggregates_by_slice
from orderloom.operators.selection import exact_quantiles
from orderloom.operators.skew import lookup_join
from orderloom.runtime import run_concurrently
from orderloom.sources.files import Location
from orderloom.sources.parquet import read_table, write_table
from orderloom.sources.tables import Table

# To avoid leakage, use only values known at order time: never the id, label or delivery time.
NUMERIC_FEATURES = (
    "valor_pedido",
    "quantidade",
    "distancia_km",
    "valor_por_item",
    "dia_semana",
)
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_COLUMNS)

# Numeric features that can still be null after cleaning.
NULLABLE_FEATURES = ("valor_pedido", "distancia_km", "valor_por_item")
MISSING_INDICATORS = tuple(f"falta_{feature}" for feature in NULLABLE_FEATURES)

# Default quantiles for the clipping bounds; QUANTILES also includes the median.
CLIP_QUANTILES = (0.01, 0.99)
QUANTILES = (CLIP_QUANTILES[0], 0.5, CLIP_QUANTILES[1])

# Vocabulary placeholder for a missing channel or region.
UNKNOWN = "desconhecido"

# Up to this width, a dense vector is cheaper to build than a sparse one.
MAX_DENSE_WIDTH = 64

TRANSFORMER_FILE = "transformador.json"
VOCABULARY = Table(
    "vocabulario", {"coluna": "string", "categoria": "string", "posicao": "int"}
)


def position_of(column: str) -> str:
    """Return the name of a feature's category index column, which is null for unseen categories."""
    return f"{column}_posicao"


NUMERIC_TYPES = dict.fromkeys([*NUMERIC_FEATURES, *MISSING_INDICATORS], "double")
MATRIX_TYPES = NUMERIC_TYPES | dict.fromkeys(
    map(position_of, CATEGORICAL_COLUMNS), "int"
)


def with_features(orders: DataFrame) -> DataFrame:
    """Add the value per item and the weekday (Monday is 0), converting NaN inputs to null."""
    normalized_df = orders.withColumns(
        {c: nan_to_null(c) for c in ("valor_pedido", "distancia_km")}
    )
    value_per_item = try_divide("valor_pedido", "quantidade")
    return normalized_df.withColumns(
        {"valor_por_item": value_per_item, "dia_semana": weekday("data_pedido")}
    )


def unpivot_categories(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot categorical features to ``coluna`` and ``categoria``; nulls become ``UNKNOWN``."""
    # Unlike ``stack``, this marks both columns as non-nullable. Joins then infer no null filters,
    # which would prevent two consumers of the same data from reusing one scan.
    filled_df = df.fillna(UNKNOWN, list(CATEGORICAL_COLUMNS))
    return filled_df.unpivot(list(id_cols), CATEGORICAL_COLUMNS, "coluna", "categoria")


@dataclass(frozen=True)
class NumericFeatureStats:
    """Training statistics for one numeric feature.

    The mean and standard deviation are computed after clipping and imputation.
    """

    atributo: str
    ausentes: int
    limite_inferior: float
    limite_superior: float
    mediana: float
    media: float
    desvio: float

    def treated(self) -> Column:
        """Clip the feature to its bounds and impute nulls with the median."""
        return _clip_and_impute(
            self.atributo, self.limite_inferior, self.mediana, self.limite_superior
        )

    def standardized(self) -> Column:
        """Standardize the clipped, imputed feature. A constant feature is only centered."""
        return (self.treated() - self.media) / (self.desvio or 1.0)


def fit_numeric_stats(
    train_df: DataFrame, clip_quantiles: tuple[float, float] = CLIP_QUANTILES
) -> list[NumericFeatureStats]:
    """Compute each numeric feature's exact bounds and median, then mean and population stddev."""
    lower, upper = clip_quantiles
    if not 0 <= lower < upper <= 1:
        raise InvalidArgument(
            f"clipping quantiles must rise from 0 to 1, unlike {clip_quantiles}"
        )
    quantiles = exact_quantiles(
        train_df, NUMERIC_FEATURES, (lower, min(max(lower, 0.5), upper), upper)
    )
    if all_null_features := [
        feature for feature in NUMERIC_FEATURES if feature not in quantiles
    ]:
        raise QualityError(
            f"the train partition has no value at all for {', '.join(all_null_features)}"
        )
    imputed_df = train_df.withColumns(
        {f"_{f}": _clip_and_impute(f, *quantiles[f]) for f in NUMERIC_FEATURES}
    )
    agg_exprs = [
        f"struct(count_if({f} IS NULL), avg(_{f}), stddev_pop(_{f}))"
        for f in NUMERIC_FEATURES
    ]
    numeric_stats = []
    for feature, (null_count, mean, stddev) in zip(
        NUMERIC_FEATURES, imputed_df.selectExpr(agg_exprs).first()
    ):
        low, median, high = quantiles[feature]
        if low == high:
            # Merging partial aggregates introduces floating-point error that scaling would amplify.
            mean, stddev = low, 0.0
        if not math.isfinite(mean + stddev):
            raise QualityError(f"the values of {feature} are too large to be scaled")
        numeric_stats.append(
            NumericFeatureStats(feature, null_count, low, high, median, mean, stddev)
        )
    return numeric_stats


def with_category_indices(categories: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``posicao``, the zero-based index of each distinct ``categoria`` in code point order."""
    slice_key = substring("categoria", 1, 3)
    indexed_df = with_running_aggregates_by_slice(
        categories, "categoria", slice_key, partition_cols, posicao=count_before()
    )
    return indexed_df.withColumn("posicao", col("posicao").cast("int"))


@dataclass(frozen=True)
class FeatureTransformer:
    """Transforms raw features into the model's feature matrix.

    The vocabulary is a table and each row stores only its category indices, so neither driver
    memory nor row size grows with cardinality. ``sizes`` holds each column's cardinality.
    """

    train_rows: int
    scales: list[NumericFeatureStats]
    sizes: dict[str, int]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        train_rows: int,
        folder: Location,
        clip_quantiles: tuple[float, float] = CLIP_QUANTILES,
    ) -> FeatureTransformer:
        """Fit on the features in ``train_df`` (``train_rows`` rows) and save to ``folder``."""
        vocabulary = with_category_indices(
            unpivot_categories(train_df).distinct(), "coluna"
        )
        cardinality_exprs = [
            expr(f"count_if(coluna = '{column}') AS {column}")
            for column in CATEGORICAL_COLUMNS
        ]
        numeric_stats, write_result = run_concurrently(
            train_df.sparkSession,
            lambda: fit_numeric_stats(train_df, clip_quantiles),
            lambda: write_table(
                vocabulary, folder / VOCABULARY.name, *cardinality_exprs
            ),
        )
        transformer = cls(
            train_rows, numeric_stats, write_result.metrics, write_result.rows
        )
        transformer.save_statistics(folder)
        return transformer

    @classmethod
    def load(cls, folder: Location) -> FeatureTransformer:
        """Load a saved transformer from ``folder``."""
        metadata = (folder / TRANSFORMER_FILE).read_json()
        numeric_stats = [NumericFeatureStats(**stats) for stats in metadata["scales"]]
        vocabulary = read_table(folder, VOCABULARY)
        return cls(metadata["train_rows"], numeric_stats, metadata["sizes"], vocabulary)

    def save(self, folder: Location) -> None:
        """Save the vocabulary and fitted statistics to another folder."""
        write_table(self.vocabulary, folder / VOCABULARY.name)
        self.save_statistics(folder)

    def save_statistics(self, folder: Location) -> None:
        """Save the fitted statistics as JSON, without the vocabulary."""
        numeric_stats = list(map(asdict, self.scales))
        metadata = {
            "train_rows": self.train_rows,
            "scales": numeric_stats,
            "sizes": self.sizes,
        }
        (folder / TRANSFORMER_FILE).write_json(metadata)

    @property
    def numeric_columns(self) -> list[str]:
        """The numeric features, then a missing-value indicator for each with nulls in training."""
        features_with_nulls = [
            stats.atributo for stats in self.scales if stats.ausentes
        ]
        return [
            *NUMERIC_FEATURES,
            *[f"falta_{feature}" for feature in features_with_nulls],
        ]

    @property
    def spans(self) -> dict[str, range]:
        """The index range of each categorical feature's one-hot encoding in ``vector``."""
        cardinalities = [self.sizes[column] for column in CATEGORICAL_COLUMNS]
        offsets = accumulate(cardinalities, initial=len(self.numeric_columns))
        return dict(zip(CATEGORICAL_COLUMNS, starmap(range, pairwise(offsets))))

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(self.numeric_columns) + sum(self.sizes.values())

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardize numeric features in place; add missing-value indicators and category indices.

        Indicators that are not part of the feature matrix are null.
        """
        numeric_exprs = dict.fromkeys(MISSING_INDICATORS, lit(None).cast("double"))
        for stats in self.scales:
            numeric_exprs[stats.atributo] = stats.standardized()
            if null_rate := stats.ausentes / self.train_rows:
                is_missing = isnull(stats.atributo).cast("double")
                numeric_exprs[f"falta_{stats.atributo}"] = (
                    is_missing - null_rate
                ) / math.sqrt(null_rate - null_rate**2)
        indexed_df = df
        for column in CATEGORICAL_COLUMNS:
            join_key = {"_category": coalesce(column, lit(UNKNOWN))}
            lookup_df = self.vocabulary.filter(col("coluna") == column)
            lookup_df = lookup_df.selectExpr(
                "categoria AS _category", f"posicao AS {position_of(column)}"
            )
            keyed_df = indexed_df.withColumns(join_key)
            keyed_input_df = df.withColumns(join_key)
            indexed_df = lookup_join(
                keyed_df,
                lookup_df,
                ["_category"],
                "left",
                NUMERIC_FEATURES,
                keyed_input_df,
            )
        return indexed_df.drop("_category").withColumns(numeric_exprs)

    def vector(self) -> Column:
        """Assemble the transformed features into a ``pyspark.ml`` vector.

        Vectors wider than ``MAX_DENSE_WIDTH`` are sparse. Unseen categories encode as all zeros.
        """
        numeric_cols = self.numeric_columns
        if self.width <= MAX_DENSE_WIDTH:
            return array_to_vector(
                concat(array(*numeric_cols), *map(self.one_hot, CATEGORICAL_COLUMNS))
            )
        one_hot_indices = [
            f"{span.start} + {position_of(column)}"
            for column, span in self.spans.items()
        ]
        indices = f"array_compact(array({', '.join([*map(str, range(len(numeric_cols))), *one_hot_indices])}))"
        values = f"slice(array({', '.join([*numeric_cols, *['1D'] * len(one_hot_indices)])}), 1, size({indices}))"
        fields = f"0Y AS type, {self.width} AS size, {indices} AS indices, {values} AS values"
        # Spark has no function to build a sparse vector, but its JSON parser supports VectorUDT.
        vector_json = expr(f"to_json(struct(struct({fields}) AS vector))")
        return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]

    def one_hot(self, column: str) -> Column:
        """One-hot encode a feature's category index, with one entry per training category."""
        size = self.sizes[column]
        index_col = position_of(column)
        # Slice each row's encoding from one constant array of zeros with a single 1 in the middle.
        template = f"concat(array_repeat(0, {size}), array(1), array_repeat(0, {size}))"
        return expr(
            f"slice({template}, {size + 1} - coalesce({index_col}, -1), {size})"
        )

    def is_finite(self) -> Column:
        """Check that a transformed row's numeric columns contain no null, NaN or infinity."""
        return is_finite(
            expr(" + ".join(f"0 * {column}" for column in self.numeric_columns))
        )


def _clip_and_impute(feature: str, low: float, median: float, high: float) -> Column:
    return coalesce(clip(col(feature).cast("double"), low, high), lit(median))
