"""Target encoding for categorical columns of any cardinality."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.rates import zero_if_null
from staylens.models.logistic import Features
from staylens.sources.lookup import Lookup

# Prior strength, in rows, for shrinking rare categories toward the base rate.
_PRIOR_ROWS = 20


def _label_key(column: str) -> Column:
    return F.xxhash64(F.lit(column), column)


class TargetEncoder:
    """Encode categories as the smoothed log-odds of binary outcomes relative to the base rate.

    Encodings are joined from a lookup table rather than collected to the driver. Null is treated
    as its own category, and categories unseen in training fall back to the base rate.
    """

    def __init__(
        self, training_df: DataFrame, columns: Sequence[str], outcomes: Sequence[str]
    ):
        self._columns, self._outcomes = columns, outcomes
        row_count, *positive_counts = training_df.agg(
            F.count("*"), *[zero_if_null(F.sum(o)) for o in outcomes]
        ).first()

        def log_odds_ratio(outcome: str, base_rate: float) -> Column:
            smoothed_rate = (F.sum(outcome) + _PRIOR_ROWS * base_rate) / (
                F.count("*") + _PRIOR_ROWS
            )
            return (
                F.log(smoothed_rate / (1 - smoothed_rate))
                - math.log(base_rate / (1 - base_rate))
            ).alias(outcome)

        keys = F.explode(F.array(*map(_label_key, columns))).alias("_label")
        by_category = training_df.select(keys, *outcomes).groupBy("_label")
        base_rates = [(count + 0.5) / (row_count + 1) for count in positive_counts]
        self._odds = Lookup(by_category.agg(*map(log_odds_ratio, outcomes, base_rates)))

    def attach(self, df: DataFrame) -> DataFrame:
        """Return `df` with the encoded columns that `features` references."""
        for column in self._columns:
            joined = self._odds.join_to(
                df.withColumn("_label", _label_key(column)), ["_label"]
            )
            df = joined.toDF(
                "_label",
                *df.columns,
                *[f"{outcome}_by_{column}" for outcome in self._outcomes],
            ).drop("_label")
        return df

    def features(self, *outcomes: str) -> Features:
        """Return one feature expression for each encoded column and each of `outcomes`."""
        names = [
            f"{outcome}_by_{column}" for outcome in outcomes for column in self._columns
        ]
        return {name: zero_if_null(name) for name in names}
