"""Logistic regression whose features and predictions are plain column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.scratch import materialize

Features = Mapping[str, Column]

# Round weights to remove the floating-point noise caused by varying summation order.
_WEIGHT_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic model with an intercept and one weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self, features: Features) -> Column:
        """Return the predicted probability as a column expression."""
        terms = (features[name] * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def _build_prior_rows(spark: SparkSession, num_features: int) -> DataFrame:
    """Build pseudo-observations with a rate of 0.5 at the origin and at each feature's unit vector.

    This weak prior keeps the solution finite and unique even with constant features, a single
    outcome class or empty input.
    """
    one_hot = F.transform(
        F.sequence(F.lit(1), F.lit(num_features)), lambda index: index == F.col("id")
    )
    return spark.range(num_features + 1, numPartitions=1).select(
        one_hot.cast("array<double>").alias("point"),
        F.lit(0.5).alias("rate"),
        F.lit(1).alias("rows"),
    )


def fit_logistic(df: DataFrame, features: Features, outcome: str) -> LogisticModel:
    """Fit a logistic regression of a 0/1 `outcome` on non-null features.

    Rows with identical features are pre-aggregated into weighted rows, so the solver's few
    distributed passes scan far less data than the input.
    """
    feature_array = F.array(
        *[value.cast("double") for value in features.values()]
    ).alias("point")
    weighted_df = df.groupBy(feature_array).agg(
        F.avg(outcome).alias("rate"), F.count("*").alias("rows")
    )
    training_df = materialize(
        weighted_df.unionByName(_build_prior_rows(df.sparkSession, len(features)))
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", labelCol="rate", weightCol="rows"
    )
    model = estimator.fit(training_df.withColumn("features", array_to_vector("point")))
    weights = [
        round(float(weight), _WEIGHT_DECIMAL_PLACES) for weight in model.coefficients
    ]
    return LogisticModel(
        round(model.intercept, _WEIGHT_DECIMAL_PLACES), dict(zip(features, weights))
    )
