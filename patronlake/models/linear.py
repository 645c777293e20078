"""Linear models fitted with Spark ML and stored as human-readable coefficient tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from patronlake.operators.frames import create_literal_df

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and one weight per feature. Predicts a constant if there are no weights."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, estimator: Predictor, df: DataFrame, features: list[str]
    ) -> LinearModel:
        """Fit a linear or logistic regression on the given feature columns of `df`."""
        model = estimator.fit(
            VectorAssembler(inputCols=features, outputCol="features").transform(df)
        )
        return cls(
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
        )

    @classmethod
    def from_frame(cls, coefficients_df: DataFrame) -> LinearModel:
        """Load a model from a DataFrame produced by `as_frame`."""
        weights = dict(coefficients_df.collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per coefficient."""
        rows = [(_INTERCEPT, self.intercept), *self.weights.items()]
        return create_literal_df(spark, rows, "feature string, coefficient double")

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor, summed in a fixed order so that a reloaded model gives identical scores."""
        return sum(
            (self.weights[name] * features[name] for name in sorted(self.weights)),
            lit(self.intercept),
        )
