"""Rank retention actions and their target segments by estimated impact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import months_apart
from staylens.functions.rates import DECIMAL_PLACES, ratio
from staylens.operators.comparisons import engaged_in_month, flagged_by_month
from staylens.operators.engagement import (
    AsOf,
    last_day,
    aggregate_per_user,
    user_months,
)
from staylens.operators.shaping import with_row_index
from staylens.sources.scratch import materialize
from staylens.vocabulary import DEFAULT_VOCABULARY, SEGMENTS, Vocabulary

# An action's impact is measured in users who are active this many months after signup.
TARGET_MONTH = 3
# Each entry is (action name, audience flag, flag for the step that the action promotes).
ACTIONS = (
    ("shorten_onboarding", "registered", "is_onboarded"),
    ("guide_to_first_key_action", "is_onboarded", "is_activated"),
    ("bring_back_in_month_1", "registered", "came_back"),
    ("prevent_early_churn", "came_back", "has_not_churned"),
)
# Prior strength, in users, for shrinking the noisy rates of small segments toward the average.
_PRIOR_USERS = 100
_COUNT_COLUMNS = ("audience", "passed", "retained", "passed_and_retained")


def _count_action_outcomes(
    users: DataFrame,
    events: DataFrame,
    dimensions: Sequence[str],
    vocabulary: Vocabulary,
) -> DataFrame:
    """Count the audience, step completions and retained users per action and segment."""
    user_flags = aggregate_per_user(
        users.select("user_id", "signup_date", *dimensions),
        user_months(events, vocabulary),
        registered=F.lit(True),
        is_onboarded=flagged_by_month("onboarded", TARGET_MONTH - 1),
        is_activated=flagged_by_month("first_key_action", TARGET_MONTH - 1),
        came_back=engaged_in_month(1),
        has_not_churned=~flagged_by_month("churned", TARGET_MONTH - 1),
        is_retained=engaged_in_month(TARGET_MONTH),
    )
    stack_args = [
        arg
        for name, audience, step in ACTIONS
        for arg in (F.lit(name), F.col(audience), F.col(step))
    ]
    stacked_actions = F.stack(F.lit(len(ACTIONS)), *stack_args)
    return (
        user_flags.select(
            *dimensions,
            "is_retained",
            stacked_actions.alias("action", "applies", "step")
        )
        .filter("applies")
        .groupBy("action", *dimensions)
        .agg(
            F.count("*").alias("audience"),
            F.count_if("step").alias("passed"),
            F.count_if("is_retained").alias("retained"),
            F.count_if(F.col("step") & F.col("is_retained")).alias(
                "passed_and_retained"
            ),
        )
        .unpivot(["action", *_COUNT_COLUMNS], None, "dimension", "segment")
        .groupBy("action", "dimension", "segment")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )


def retention_action_priorities(
    users: DataFrame,
    events: DataFrame,
    dimensions: Sequence[str] = SEGMENTS,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Rank the (action, segment) pairs that could add retained users in month 3, largest gain first.

    The gain is the product of audience size, the rate gap to the best segment in the same
    dimension, and the retention lift of users who complete the step. The lift is observational,
    not causal, so gains are upper estimates. Segments of different dimensions overlap.
    """
    eligible_users = users.filter(
        months_apart(last_day(events, as_of), "signup_date") > TARGET_MONTH
    )
    outcome_counts = materialize(
        _count_action_outcomes(eligible_users, events, dimensions, vocabulary)
    )

    group_keys = ["action", "dimension"]
    audience, passed, retained, passed_retained = map(F.sum, _COUNT_COLUMNS)
    lift = F.try_divide(passed_retained, passed) - F.try_divide(
        retained - passed_retained, audience - passed
    )
    baselines = outcome_counts.groupBy(group_keys).agg(
        (passed / audience).alias("usual"), lift.alias("lift")
    )
    smoothed_rate = (F.col("passed") + _PRIOR_USERS * F.col("usual")) / (
        F.col("audience") + _PRIOR_USERS
    )
    segment_rates = outcome_counts.join(baselines, group_keys).withColumn(
        "blended", smoothed_rate
    )
    target_rates = segment_rates.groupBy(group_keys).agg(
        F.max("blended").alias("target")
    )

    gain = F.col("audience") * (F.col("target") - F.col("blended")) * F.col("lift")
    sort_keys = [F.desc("gain"), "action", "dimension", "segment"]
    candidates = (
        segment_rates.join(target_rates, group_keys)
        .withColumn("gain", gain)
        .filter(F.col("gain") > 0)
    )
    return with_row_index(candidates, sort_keys, "place").select(
        (F.col("place") + 1).alias("priority"),
        "action",
        "dimension",
        "segment",
        F.col("audience").alias("audience_users"),
        ratio("passed", "audience").alias("current_rate"),
        F.round("target", DECIMAL_PLACES).alias("target_rate"),
        F.round("lift", DECIMAL_PLACES).alias("retention_lift"),
        F.round("gain", 2).alias("potential_retained_users"),
    )
