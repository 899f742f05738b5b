"""Analyses for tracking the north star metric and tuning nudge and inactivity thresholds."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import months_apart
from staylens.functions.event_types import is_event_type
from staylens.functions.rates import ratio
from staylens.operators.cohorts import assign_signup_cohorts
from staylens.operators.comparisons import engaged_in_month, flagged_by_month
from staylens.operators.engagement import (
    AsOf,
    log_end_time,
    last_day,
    aggregate_per_user,
    get_user_active_days,
    user_months,
)
from staylens.operators.funnel import user_milestones
from staylens.operators.shaping import calendar_window
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def north_star_tracker(
    users: DataFrame,
    events: DataFrame,
    baseline_cohorts: int = 6,
    z_threshold: float = 3.0,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compare each cohort's month-1 retention with prior cohorts, and report its funnel rates.

    Onboarding and key actions count only through month 1, so all cohorts have the same observation
    window. `shift` is the two-proportion z-score against the pooled baseline. `signal` is 'rise' or
    'drop' beyond `z_threshold`, 'steady' within it, and null when the z-score is undefined.
    """
    eligible_users = users.filter(
        months_apart(last_day(events, as_of), "signup_date") > 1
    )
    user_flags = aggregate_per_user(
        assign_signup_cohorts(eligible_users, ["signup_date"]),
        user_months(events, vocabulary),
        is_onboarded=flagged_by_month("onboarded", 1),
        is_activated=flagged_by_month("first_key_action", 1),
        is_retained=engaged_in_month(1),
    )
    cohorts = user_flags.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_users"),
        ratio(F.count_if("is_onboarded"), F.count("*")).alias("onboarding_rate"),
        ratio(F.count_if("is_activated"), F.count("*")).alias("key_action_rate"),
        F.count_if("is_retained").alias("retained"),
    )
    baseline_window = calendar_window("cohort_month").rowsBetween(-baseline_cohorts, -1)
    size = F.col("cohort_users")
    retained = F.col("retained")
    baseline_size = F.sum(size).over(baseline_window)
    baseline_retained = F.sum(retained).over(baseline_window)
    pooled_rate = (retained + baseline_retained) / (size + baseline_size)
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / size + 1 / baseline_size)
    )
    scored_cohorts = cohorts.withColumns(
        {
            "month_1_retention": ratio(retained, size),
            "baseline_retention": ratio(baseline_retained, baseline_size),
            "shift": F.try_divide(
                retained / size - baseline_retained / baseline_size, standard_error
            ),
        }
    )
    z_score = F.col("shift")
    signal = (
        F.when(F.abs(z_score) <= z_threshold, "steady")
        .when(z_score > 0, "rise")
        .when(z_score < 0, "drop")
    )
    return scored_cohorts.withColumn("signal", signal).drop("retained")


def nudge_timing(
    events: DataFrame,
    delay_hours: Sequence[int] = (1, 6, 12, 24, 48, 72, 168),
    horizon: timedelta = timedelta(days=14),
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute nudge reach and the share of unnecessary nudges for each delay after signup.

    A nudge is unnecessary if the user completes onboarding anyway within `horizon` of signup.
    Only users observed for the full horizon are counted.
    """
    time_to_onboard = F.col("wait")
    delay = F.make_dt_interval(hours=F.col("delay_hours"))
    is_fully_observed = F.col("signup_time") + F.lit(horizon) <= log_end_time(
        events, as_of
    )
    nudged_count = F.count_if(time_to_onboard.isNull() | (time_to_onboard > delay))
    unnecessary_count = F.count_if(
        (time_to_onboard > delay) & (time_to_onboard <= F.lit(horizon))
    )
    return (
        user_milestones(
            events.filter(is_event_type(vocabulary.signup, vocabulary.onboarding)),
            vocabulary,
        )
        .filter(is_fully_observed)
        .withColumn("wait", F.col("onboarded_time") - F.col("signup_time"))
        .withColumn("delay_hours", F.explode(F.lit(list(delay_hours))))
        .groupBy("delay_hours")
        .agg(
            nudged_count.alias("nudged_users"),
            ratio(nudged_count, F.count("*")).alias("nudged_share"),
            ratio(unnecessary_count, nudged_count).alias("needless_share"),
        )
    )


def idle_return_odds(
    events: DataFrame,
    thresholds: Sequence[int] = (7, 14, 30, 45, 60, 90),
    horizon_days: int = 90,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute how often users return within `horizon_days` of reaching each idle-day threshold.

    Open-ended inactivity periods are included, provided the full horizon has been observed.
    """
    user_window = Window.partitionBy("user_id").orderBy("activity_date")
    gap, idle_days = F.col("gap"), F.col("idle_days")
    return (
        get_user_active_days(events, vocabulary)
        .withColumn(
            "gap",
            F.datediff(F.lead("activity_date").over(user_window), "activity_date"),
        )
        .withColumn(
            "observed_days", F.datediff(last_day(events, as_of), "activity_date")
        )
        .withColumn("idle_days", F.explode(F.lit(list(thresholds))))
        .filter(
            (gap.isNull() | (gap > idle_days))
            & (F.col("observed_days") >= idle_days + horizon_days)
        )
        .groupBy("idle_days")
        .agg(
            F.count("*").alias("pauses"),
            F.count_if(gap <= idle_days + horizon_days).alias("ended"),
        )
        .withColumn("return_rate", ratio("ended", "pauses"))
    )
