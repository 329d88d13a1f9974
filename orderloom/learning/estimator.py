"""Feature preprocessing as a ``pyspark.ml`` stage that can be combined with any classifier."""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from orderloom.learning.cleaning import CATEGORICAL_COLUMNS
from orderloom.learning.features import (
    CLIP_QUANTILES,
    MISSING_INDICATORS,
    FeatureTransformer,
    position_of,
    with_features,
)
from orderloom.learning.model import build_logistic_regression
from orderloom.sources.files import Location, create_scratch_folder


class _ClippingParams(Params):
    lowerQuantile = Param(
        Params._dummy(),
        "lowerQuantile",
        "quantile of the lower bound",
        TypeConverters.toFloat,
    )
    upperQuantile = Param(
        Params._dummy(),
        "upperQuantile",
        "quantile of the upper bound",
        TypeConverters.toFloat,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            lowerQuantile=CLIP_QUANTILES[0], upperQuantile=CLIP_QUANTILES[1]
        )

    @property
    def clipping(self) -> tuple[float, float]:
        """The lower and upper clipping quantiles."""
        return self.getOrDefault(self.lowerQuantile), self.getOrDefault(
            self.upperQuantile
        )


class OrderFeaturesModel(Model, _ClippingParams, MLReadable, MLWritable):
    """Clips and imputes the numeric features in place, and adds the ``features`` vector column."""

    transformer: FeatureTransformer

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the quantiles, fitted statistics and vocabulary."""
        return _OrderFeaturesModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with ``write``."""
        return _OrderFeaturesModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        transformer = self.transformer
        imputed_cols = {
            f"_{stats.atributo}": stats.treated() for stats in transformer.scales
        }
        return (
            transformer.transform(with_features(dataset).withColumns(imputed_cols))
            .withColumn("features", transformer.vector())
            .drop(
                *transformer.numeric_columns,
                *MISSING_INDICATORS,
                *map(position_of, CATEGORICAL_COLUMNS),
            )
            .withColumnsRenamed({name: name.removeprefix("_") for name in imputed_cols})
        )


class OrderFeatures(
    Estimator, _ClippingParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits clipping bounds, imputation values, scaling and the vocabulary on clean orders."""

    def __init__(
        self,
        lowerQuantile: float = CLIP_QUANTILES[0],
        upperQuantile: float = CLIP_QUANTILES[1],
    ) -> None:
        super().__init__()
        self._set(lowerQuantile=lowerQuantile, upperQuantile=upperQuantile)

    def _fit(self, dataset: DataFrame) -> OrderFeaturesModel:
        folder = create_scratch_folder(dataset.sparkSession, "order-features")
        model = self._copyValues(OrderFeaturesModel())
        model.transformer = FeatureTransformer.fit(
            with_features(dataset), dataset.count(), folder, self.clipping
        )
        return model


def build_delay_pipeline(
    train_rows: int, clip_quantiles: tuple[float, float] = CLIP_QUANTILES
) -> Pipeline:
    """Build a preprocessing and logistic regression pipeline that takes clean orders as input."""
    # Category weights are not centered after fitting, so the optimizer must fully converge.
    classifier = build_logistic_regression(train_rows).setTol(1e-10).setMaxIter(500)
    return Pipeline(stages=[OrderFeatures(*clip_quantiles), classifier])


class _OrderFeaturesModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.transformer.save(Location(self.sparkSession, path))


class _OrderFeaturesModelReader(DefaultParamsReader):
    def load(self, path: str) -> OrderFeaturesModel:
        model = super().load(path)
        model.transformer = FeatureTransformer.load(Location(self.sparkSession, path))
        return model
