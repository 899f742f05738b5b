"""Signup cohorts and cohort retention metrics.

A user is retained in a period only if they engaged during it, so retention can start below 100%
and rise again. Activity before a user's signup month and unregistered user IDs are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import (
    ascending_sequence,
    month_start,
    months_apart,
    week_start,
)
from staylens.functions.day_masks import count_active_days, last_day_in_mask
from staylens.functions.rates import mean_rate, zero_if_null, ratio
from staylens.operators.engagement import (
    AsOf,
    build_day_masks,
    filter_engagement_events,
    last_day,
    monthly_activity,
    aggregate_per_user,
    filter_as_of,
)
from staylens.operators.shaping import null_safe_join, with_subtotals
from staylens.vocabulary import DEFAULT_VOCABULARY, SEGMENTS, Vocabulary

OFFSET_COLUMN = "months_since_signup"


def assign_signup_cohorts(
    users: DataFrame, extra_columns: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Assign each user a cohort month from `signup_date`, dropping users where it is null."""
    valid_users = users.filter(F.col("signup_date").isNotNull())
    return valid_users.select(
        "user_id", month_start("signup_date").alias("cohort_month"), *extra_columns
    )


def cohort_sizes(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the users in each cohort, active or not, optionally grouped by columns of `users`."""
    by_cohort = assign_signup_cohorts(users, by).groupBy("cohort_month", *by)
    return by_cohort.agg(F.count("*").alias("cohort_users"))


def monthly_new_users(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count signups per month, optionally grouped by columns of `users`."""
    column_mapping = {"cohort_month": "signup_month", "cohort_users": "new_users"}
    return cohort_sizes(users, by).withColumnsRenamed(column_mapping)


def with_cohort_offset(
    users: DataFrame, activity: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Add the cohort and months since signup to `activity`, which has one row per user and month."""
    return (
        activity.select("user_id", "activity_month")
        .join(assign_signup_cohorts(users, extra_columns), "user_id")
        .filter(F.col("activity_month") >= F.col("cohort_month"))
        .withColumn(OFFSET_COLUMN, months_apart("activity_month", "cohort_month"))
        .select(
            "user_id", "cohort_month", "activity_month", OFFSET_COLUMN, *extra_columns
        )
    )


def cohort_activity(
    users: DataFrame, events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return one row per user and active month, with months since signup and segment columns."""
    return with_cohort_offset(users, monthly_activity(events, vocabulary), SEGMENTS)


def _count_active_users(
    users: DataFrame, activity: DataFrame, by: Sequence[str]
) -> DataFrame:
    grouped = with_cohort_offset(users, activity, by).groupBy(
        *by, "cohort_month", OFFSET_COLUMN
    )
    return grouped.agg(F.count("*").alias("active_users"))


def with_retention_rate(
    active_counts: DataFrame, sizes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join `active_users` per cohort and offset to `cohort_sizes` and add the retention rate."""
    joined = null_safe_join(active_counts, sizes, [*by, "cohort_month"])
    rate = ratio("active_users", "cohort_users").alias("retention_rate")
    return joined.select(
        *by, "cohort_month", OFFSET_COLUMN, "cohort_users", "active_users", rate
    )


def retention_from_activity(
    users: DataFrame, activity: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute cohort retention from one row per user and active month, omitting empty periods."""
    return with_retention_rate(
        _count_active_users(users, activity, by), cohort_sizes(users, by), by
    )


def cohort_retention(
    users: DataFrame, events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the share of each signup-month cohort that is active in each month since signup."""
    retention = retention_from_activity(users, monthly_activity(events, vocabulary))
    return retention.orderBy("cohort_month", OFFSET_COLUMN)


def segment_retention(
    users: DataFrame,
    events: DataFrame,
    by: Sequence[str] = SEGMENTS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute cohort retention per combination of `by`, relative to that segment's cohort size."""
    return retention_from_activity(users, monthly_activity(events, vocabulary), by)


def retention_matrix(
    retention: DataFrame, offsets: Sequence[int] | None = None
) -> DataFrame:
    """Pivot retention to one row per cohort and a `month_N` column per offset, null if missing.

    If `offsets` is omitted, the distinct offsets are first collected to the driver. Their number
    is bounded by the months the data spans.
    """
    if offsets is None:
        offsets = sorted(
            row[0] for row in retention.select(OFFSET_COLUMN).distinct().collect()
        )
    pivoted = (
        retention.groupBy("cohort_month")
        .pivot(OFFSET_COLUMN, list(offsets))
        .max("retention_rate")
    )
    return pivoted.toDF("cohort_month", *[f"month_{offset}" for offset in offsets])


def to_heatmap_rows(matrix: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """Format a retention matrix for charting, with a yyyy-MM row label and a fixed schema."""
    month_columns = [f"month_{offset}" for offset in offsets]
    missing_columns = {
        name: F.lit(None).cast("double")
        for name in month_columns
        if name not in matrix.columns
    }
    label = F.date_format("cohort_month", "yyyy-MM").alias("cohort_label")
    return matrix.withColumns(missing_columns).select(
        "cohort_month", label, *month_columns
    )


def retention_milestones(
    retention: DataFrame, offsets: Sequence[int] = (1, 3, 6)
) -> DataFrame:
    """Return retention at a few fixed offsets to show the trend across cohorts."""
    return retention_matrix(retention, offsets)


def rate_at_offset(offset: int) -> Column:
    """Return the retention rate for rows at `offset`, and null for all other rows."""
    return F.when(F.col(OFFSET_COLUMN) == offset, F.col("retention_rate"))


def average_retention(
    retention: DataFrame, offsets: Sequence[int] = (1, 3)
) -> DataFrame:
    """Compute unweighted mean retention per offset, over the cohorts with a row at that offset."""
    filtered = retention.filter(F.col(OFFSET_COLUMN).isin(*offsets))
    return filtered.groupBy(OFFSET_COLUMN).agg(
        mean_rate("retention_rate").alias("average_retention")
    )


def slicer_retention_measures(
    users: DataFrame,
    events: DataFrame,
    offsets: Sequence[int] = (1, 3),
    slicers: Sequence[str] = SEGMENTS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute unrounded mean cohort retention at each offset for every slicer combination.

    A mean of rates cannot be rolled up by a BI tool, so each subset of `slicers` is computed from
    counts. As on the dashboard, a cohort is included only where it has an active user.
    """
    months_since_signup = months_apart("activity_month", "cohort_month")
    activity_aggs = {
        f"active_{offset}": F.count_if(months_since_signup == offset)
        for offset in offsets
    }
    activity = monthly_activity(events, vocabulary)
    user_metrics = aggregate_per_user(
        assign_signup_cohorts(users, slicers), activity, **activity_aggs
    )
    cohort_counts = user_metrics.groupBy("cohort_month", *slicers).agg(
        F.count("*").alias("users"),
        *[F.sum(name).alias(name) for name in activity_aggs],
    )
    rates = {
        offset: ratio(F.nullifzero(f"active_{offset}"), "users") for offset in offsets
    }
    by_slicers = with_subtotals(cohort_counts, slicers, ["cohort_month"]).groupBy(
        "grouped_by", *slicers
    )
    return by_slicers.agg(
        F.sum("users").alias("users"),
        *[F.count(rates[n]).alias(f"month_{n}_cohorts") for n in offsets],
        *[
            mean_rate(rates[n], rounded=False).alias(f"month_{n}_retention")
            for n in offsets
        ],
    )


def recent_cohort_retention(
    retention: DataFrame, offset: int = 1, num_cohorts: int = 6
) -> DataFrame:
    """Compute the latest cohorts' unrounded mean retention at `offset`, as a leading indicator."""
    latest_cohorts = (
        retention.filter(F.col(OFFSET_COLUMN) == offset)
        .orderBy(F.desc("cohort_month"))
        .limit(num_cohorts)
    )
    return latest_cohorts.agg(
        F.count("*").alias("cohorts"),
        mean_rate("retention_rate", rounded=False).alias("average_retention"),
    )


def build_retention_triangle(
    users: DataFrame, activity: DataFrame, last_month: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return cohort size and active users at every offset up to `last_month`, zero-filling gaps."""
    sizes = cohort_sizes(users, by).withColumn(
        "_age", months_apart(last_month, "cohort_month")
    )
    grid = sizes.withColumn(
        OFFSET_COLUMN, F.explode(ascending_sequence(0, F.col("_age")))
    ).drop("_age")
    active_counts = _count_active_users(users, activity, by)
    joined = null_safe_join(
        grid, active_counts, [*by, "cohort_month", OFFSET_COLUMN], "left"
    )
    return joined.withColumn("active_users", zero_if_null("active_users"))


def retention_curve(
    users: DataFrame,
    events: DataFrame,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute retention by month since signup, pooled over users and as an unweighted cohort mean.

    Like the headline metrics, the unweighted mean skips cohorts with no active users at an offset.
    Comparing it with the pooled rate shows the resulting upward bias.
    """
    activity = monthly_activity(filter_as_of(events, as_of), vocabulary)
    cohort_rate = F.when(
        F.col("active_users") > 0, ratio("active_users", "cohort_users")
    )
    eligible_count = F.sum("cohort_users")
    active_count = F.sum("active_users")
    return (
        build_retention_triangle(users, activity, last_day(events, as_of))
        .groupBy(OFFSET_COLUMN)
        .agg(
            eligible_count.alias("eligible_users"),
            active_count.alias("active_users"),
            ratio(active_count, eligible_count).alias("pooled_retention"),
            mean_rate(cohort_rate).alias("average_retention"),
        )
    )


def weekly_cohort_retention(
    users: DataFrame,
    events: DataFrame,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute retention for observed Monday-to-Sunday weeks only, zero-filling inactive weeks."""
    cohorts = users.select("user_id", week_start("signup_date").alias("cohort_week"))

    def weeks_after_signup(week: Column | str) -> Column:
        return (F.datediff(week, "cohort_week") / 7).cast("int")

    active_counts = (
        filter_engagement_events(filter_as_of(events, as_of), vocabulary)
        .select("user_id", week_start("event_time").alias("week"))
        .distinct()
        .join(cohorts, "user_id")
        .groupBy("cohort_week", weeks_after_signup("week").alias("weeks_since_signup"))
        .agg(F.count("*").alias("active_users"))
    )
    grid = (
        cohorts.groupBy("cohort_week")
        .agg(F.count("*").alias("cohort_users"))
        .withColumn("age", weeks_after_signup(week_start(last_day(events, as_of))))
        .withColumn(
            "weeks_since_signup", F.explode(ascending_sequence(0, F.col("age")))
        )
    )
    counts = (
        grid.join(active_counts, ["cohort_week", "weeks_since_signup"], "left")
        .drop("age")
        .fillna(0)
    )
    return counts.withColumn("retention_rate", ratio("active_users", "cohort_users"))


def day_n_retention(
    users: DataFrame,
    events: DataFrame,
    days: Sequence[int] = (1, 7, 30, 90),
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute each cohort's day-N retention and unbounded (on or after day N) retention.

    Only users who have reached day N after signup are counted.
    """

    def build_day_outcome(day_n: int) -> Column:
        day = F.date_add("signup_date", day_n)
        is_active = F.max(count_active_days(day, day)) == 1
        return F.struct(F.lit(day_n).alias("day_n"), is_active.alias("on_day"))

    user_metrics = aggregate_per_user(
        assign_signup_cohorts(users, ["signup_date"]),
        build_day_masks(
            filter_engagement_events(filter_as_of(events, as_of), vocabulary)
        ),
        last_active=F.max(last_day_in_mask(F.col("day_mask"))),
        targets=F.array(*map(build_day_outcome, days)),
    )
    target_day = F.date_add("signup_date", "day_n")
    counts = (
        user_metrics.select(
            "cohort_month", "signup_date", "last_active", F.inline("targets")
        )
        .filter(target_day <= last_day(events, as_of))
        .groupBy("cohort_month", "day_n")
        .agg(
            F.count("*").alias("eligible_users"),
            F.count_if("on_day").alias("on_day_users"),
            F.count_if(F.col("last_active") >= target_day).alias("on_or_after_users"),
        )
    )
    return counts.withColumns(
        {
            "on_day_rate": ratio("on_day_users", "eligible_users"),
            "on_or_after_rate": ratio("on_or_after_users", "eligible_users"),
        }
    )
