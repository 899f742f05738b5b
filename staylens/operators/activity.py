"""Active user metrics: daily, monthly and rolling counts, growth accounting and anomalies.

Only metrics that slice by segment need the users table. All others include unregistered user IDs
in their counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import month_start, months_apart
from staylens.functions.day_masks import first_day_in_mask
from staylens.functions.rates import zero_if_null, ratio
from staylens.operators.engagement import (
    build_day_masks,
    filter_engagement_events,
    engagement_events,
    explode_day_masks,
    monthly_activity,
    get_user_active_days,
)
from staylens.operators.shaping import (
    calendar_window,
    fill_calendar_gaps,
    with_subtotals,
)
from staylens.vocabulary import DEFAULT_VOCABULARY, SEGMENTS, Vocabulary


def build_daily_series(masks: DataFrame) -> DataFrame:
    """Compute DAU, calendar-month MAU and their ratio from one day mask per user and month.

    Each user is counted towards MAU on their first active day of the month, so both counts come
    from one aggregation.
    """
    is_first_active_day = F.col("activity_date") == first_day_in_mask(F.col("day_mask"))
    daily_counts = (
        explode_day_masks(masks)
        .groupBy("activity_month", "activity_date")
        .agg(
            F.count("user_id").alias("dau"),
            F.count(F.when(is_first_active_day, F.col("user_id"))).alias("_first_seen"),
        )
    )
    daily_counts = daily_counts.withColumn(
        "mau", F.sum("_first_seen").over(Window.partitionBy("activity_month"))
    )
    stickiness_rate = ratio("dau", "mau").alias("dau_mau_stickiness")
    return daily_counts.select(
        "activity_date", "dau", "activity_month", "mau", stickiness_rate
    )


def daily_active_users(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count distinct engaged users for each day with engagement."""
    return _count_daily_users(engagement_events(events, vocabulary))


def _count_daily_users(engagement: DataFrame) -> DataFrame:
    active_days = explode_day_masks(build_day_masks(engagement))
    return active_days.groupBy("activity_date").agg(F.count("user_id").alias("dau"))


def monthly_active_users(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count distinct engaged users for each calendar month with engagement."""
    by_month = engagement_events(events, vocabulary).groupBy("activity_month")
    return by_month.agg(F.count_distinct("user_id").alias("mau"))


def stickiness(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return each active day's DAU divided by the MAU of its full calendar month, sorted by date."""
    return build_daily_series(
        build_day_masks(engagement_events(events, vocabulary))
    ).orderBy("activity_date")


def activity_calendar(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return DAU and MAU for every date from the first to the last active day, zero-filling gaps."""
    return to_activity_calendar(
        build_daily_series(build_day_masks(engagement_events(events, vocabulary)))
    )


def to_activity_calendar(series: DataFrame) -> DataFrame:
    """Convert the output of `build_daily_series` to the `activity_calendar` format."""
    filled = fill_calendar_gaps(
        series.select("activity_date", "dau", "mau"), "activity_date"
    )
    month = month_start("activity_date")
    return filled.select(
        F.col("activity_date").alias("calendar_date"),
        month.alias("calendar_month"),
        zero_if_null("dau").alias("dau"),
        zero_if_null(F.max("mau").over(Window.partitionBy(month))).alias("mau"),
    )


def rolling_active_users(
    events: DataFrame,
    windows: Sequence[int] = (7, 30),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute exact DAU, rolling active users and stickiness over the longest window for every day.

    A user enters a window on their first active day or after an inactivity gap longer than the
    window, and exits once a gap exceeds that length. All counts come from running totals of
    entries and exits, so the cost does not grow with window length.
    """
    user_window = Window.partitionBy("user_id").orderBy("activity_date")
    activity_gaps = get_user_active_days(events, vocabulary).select(
        "activity_date",
        F.datediff("activity_date", F.lag("activity_date").over(user_window)).alias(
            "before"
        ),
        F.datediff(F.lead("activity_date").over(user_window), "activity_date").alias(
            "after"
        ),
    )

    def count_gaps_exceeding(gap_column: str, days: int) -> Column:
        return F.count_if(F.col(gap_column).isNull() | (F.col(gap_column) > days))

    entries_and_exits = activity_gaps.groupBy("activity_date").agg(
        F.count("*").alias("dau"),
        *[
            count_gaps_exceeding("before", days).alias(f"entering_{days}")
            for days in windows
        ],
        *[
            count_gaps_exceeding("after", days).alias(f"leaving_{days}")
            for days in windows
        ],
    )
    date_window = calendar_window("activity_date")

    def count_active_within(days: int) -> Column:
        entries = F.sum(f"entering_{days}").over(
            date_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        exits = F.sum(f"leaving_{days}").over(
            date_window.rowsBetween(Window.unboundedPreceding, -days)
        )
        return (entries - zero_if_null(exits)).alias(f"active_{days}d")

    counts = fill_calendar_gaps(entries_and_exits, "activity_date").select(
        "activity_date",
        zero_if_null("dau").alias("dau"),
        *map(count_active_within, windows),
    )
    return counts.withColumn(
        "rolling_stickiness", ratio("dau", f"active_{max(windows)}d")
    )


def growth_accounting(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Split each month's active users into new, retained and resurrected, and count lapsed users."""
    user_window = Window.partitionBy("user_id").orderBy("activity_month")
    months_since_active = months_apart(
        "activity_month", F.lag("activity_month").over(user_window)
    )
    monthly_counts = (
        monthly_activity(events, vocabulary)
        .withColumn("absence", months_since_active)
        .groupBy("activity_month")
        .agg(
            F.count("*").alias("mau"),
            F.count_if(F.col("absence").isNull()).alias("new_users"),
            F.count_if(F.col("absence") == 1).alias("retained_users"),
            F.count_if(F.col("absence") > 1).alias("resurrected_users"),
        )
    )
    previous_mau = F.lag("mau", default=0).over(calendar_window("activity_month"))
    filled = fill_calendar_gaps(monthly_counts, "activity_month", "month").fillna(0)
    return filled.withColumn("lapsed_users", previous_mau - F.col("retained_users"))


def active_user_cube(
    users: DataFrame,
    events: DataFrame,
    slicers: Sequence[str] = SEGMENTS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute MAU and active days of registered users for every slicer combination, with subtotals."""
    cells = (
        build_day_masks(filter_engagement_events(events, vocabulary))
        .join(users, "user_id")
        .groupBy("activity_month", *slicers)
        .agg(
            F.count("*").alias("mau"), F.sum(F.bit_count("day_mask")).alias("user_days")
        )
    )
    cube = with_subtotals(cells, slicers, within=["activity_month"])
    return cube.withColumn("days_per_user", ratio("user_days", "mau"))


def dau_anomalies(
    events: DataFrame,
    weeks: int = 8,
    tolerance: float = 5.0,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Flag DAU anomalies against the same weekday in the preceding `weeks` weeks.

    Using medians prevents one outage from masking the next. A day is anomalous if it deviates from
    the expected DAU by more than `tolerance` times the largest of the median absolute deviation,
    Poisson noise and one user.
    """

    def median(values: Column) -> Column:
        sorted_values = F.sort_array(values)
        return (sorted_values[(weeks - 1) // 2] + sorted_values[weeks // 2]) / 2

    series = fill_calendar_gaps(
        _count_daily_users(filter_engagement_events(events, vocabulary)),
        "activity_date",
    ).fillna(0)
    date_window = calendar_window("activity_date")
    baseline = F.array(
        *[F.lag("dau", 7 * week).over(date_window) for week in range(1, weeks + 1)]
    )
    expected = F.col("expected_dau")
    daily_stats = (
        series.withColumn("baseline", baseline)
        .filter(F.col("baseline")[weeks - 1].isNotNull())
        .withColumn("expected_dau", median(F.col("baseline")))
        .withColumn(
            "spread", median(F.transform("baseline", lambda dau: F.abs(dau - expected)))
        )
    )
    noise = F.greatest("spread", F.sqrt(expected), F.lit(1.0))
    is_anomaly = F.abs(F.col("dau") - expected) > tolerance * noise
    return daily_stats.drop("baseline").withColumn("is_anomaly", is_anomaly)
