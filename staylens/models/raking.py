"""Month-1 retention adjusted to the same user mix in every cohort.

Raking (iterative proportional fitting) rescales a cohort's weights one dimension at a time until
its marginals match those of the overall population. Users in the same categories always have the
same weight, so the data is pre-aggregated to one cell per cohort and category combination.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import months_apart
from staylens.operators.cohorts import assign_signup_cohorts
from staylens.operators.engagement import AsOf, last_day, monthly_activity
from staylens.operators.shaping import null_safe_join
from staylens.sources.scratch import IterationCheckpointer, materialize
from staylens.vocabulary import DEFAULT_VOCABULARY, SEGMENTS, Vocabulary

# Maximum cells for raking a cohort in a single task. If any cohort exceeds it, all are raked with joins.
TASK_CELLS = 200_000


def _rake_in_tasks(cells: DataFrame, passes: Sequence[str]) -> DataFrame:
    def rake_cohort(cohort: pa.Table) -> pa.Table:
        category_codes = {
            name: cohort[name]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
            for name in set(passes)
        }
        weights = cohort["users"].to_numpy().astype(float)
        for name in passes:
            marginals = np.bincount(category_codes[name], weights)[category_codes[name]]
            weights *= cohort[f"{name}_target"].to_numpy() / marginals
        adjusted_rate = weights @ cohort["rate"].to_numpy() / weights.sum()
        return pa.table(
            {"cohort_month": cohort["cohort_month"][:1], "adjusted": [adjusted_rate]}
        )

    return cells.groupBy("cohort_month").applyInArrow(
        rake_cohort, "cohort_month date, adjusted double"
    )


def _rake_by_joins(cells: DataFrame, passes: Sequence[str]) -> DataFrame:
    weighted = cells.withColumn("weight", F.col("users").cast("double"))
    checkpointer = IterationCheckpointer()
    for name in passes:
        marginals = weighted.groupBy("cohort_month", name).agg(
            F.sum("weight").alias("current")
        )
        rescaled = F.col("weight") * F.col(f"{name}_target") / F.col("current")
        joined = null_safe_join(weighted, marginals, ["cohort_month", name])
        weighted = checkpointer.advance(
            joined.withColumn("weight", rescaled).drop("current")
        )
    adjusted_rate = F.sum(F.col("weight") * F.col("rate")) / F.sum("weight")
    return weighted.groupBy("cohort_month").agg(adjusted_rate.alias("adjusted"))


def mix_adjusted_retention(
    users: DataFrame,
    events: DataFrame,
    dimensions: Sequence[str] = SEGMENTS,
    sweeps: int = 20,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute raw and reweighted month-1 retention for cohorts whose second month is complete.

    A trend that persists after reweighting reflects the product rather than the acquisition mix.
    """
    eligible_users = users.filter(
        months_apart(last_day(events, as_of), "signup_date") > 1
    )
    activity = monthly_activity(events, vocabulary).withColumn("came_back", F.lit(True))
    cells = materialize(
        assign_signup_cohorts(eligible_users, dimensions)
        .withColumn("activity_month", F.add_months("cohort_month", 1))
        .join(activity, ["user_id", "activity_month"], "left")
        .groupBy("cohort_month", *dimensions)
        .agg(F.count("*").alias("users"), F.count("came_back").alias("retained"))
    )
    cohorts = cells.groupBy("cohort_month").agg(
        F.sum("users").alias("cohort_users"),
        (F.sum("retained") / F.sum("users")).alias("raw_retention"),
        F.count("*").alias("cells"),
    )
    cells_with_targets = cells.withColumn("rate", F.col("retained") / F.col("users"))
    for name in dimensions:
        target_marginals = cells.groupBy(name).agg(
            F.sum("users").alias(f"{name}_target")
        )
        cells_with_targets = null_safe_join(
            cells_with_targets, target_marginals, [name]
        )

    fits_in_task = cohorts.filter(F.col("cells") > TASK_CELLS).isEmpty()
    rake = _rake_in_tasks if fits_in_task else _rake_by_joins
    adjusted = cohorts.drop("cells").join(
        rake(cells_with_targets, [*dimensions] * sweeps), "cohort_month"
    )
    return adjusted.withColumnRenamed("adjusted", "adjusted_retention")
