"""Forecasts of daily active users and of the retention triangle.

Each forecast holds out the end of the event log and returns actuals alongside its predictions.
A holdout of 0 forecasts future periods, which have no actuals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import ascending_sequence, month_start, months_apart
from staylens.functions.rates import zero_if_null
from staylens.operators.cohorts import OFFSET_COLUMN, build_retention_triangle
from staylens.operators.engagement import (
    AsOf,
    build_day_masks,
    filter_engagement_events,
    explode_day_masks,
    monthly_activity,
    collect_log_end_date,
)
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Damped-trend exponential smoothing of weekly totals.
_LEVEL_SMOOTHING = 0.5
_TREND_SMOOTHING = 0.05
_DAMPING = 0.9
# Weekly decay factor for day-of-week seasonality.
_WEEKDAY_DECAY = 0.9

# Prior strength, in active user-months, for shrinking a cohort's factor toward the average.
_PRIOR_ACTIVE_MONTHS = 300


def _smooth_weekly_totals(weeks: Column) -> Column:
    """Return the final `level` and `trend` of the weekly totals, and the decayed `weekdays` sums.

    `weeks` is a sorted array of active weeks, each with its daily counts (`days`) and the number
    of inactive weeks that follow it (`silent`).
    """

    def build_state(level: Column, trend: Column, weekdays: Column) -> Column:
        fields = F.struct(level, trend, weekdays)
        return fields.cast(
            "struct<level: double, trend: double, weekdays: array<double>>"
        )

    def update_state(state: Column, daily_counts: Column) -> Column:
        total = F.aggregate(daily_counts, F.lit(0.0), lambda acc, x: acc + x)
        weekdays = F.zip_with(
            state["weekdays"], daily_counts, lambda acc, x: _WEEKDAY_DECAY * acc + x
        )
        damped_trend = _DAMPING * state["trend"]
        residual = total - state["level"] - damped_trend
        level = total - (1 - _LEVEL_SMOOTHING) * residual
        trend = damped_trend + _TREND_SMOOTHING * residual
        reset_state = build_state(total, F.lit(0), weekdays)
        return F.when(state["level"] <= 0, reset_state).otherwise(
            build_state(level, trend, weekdays)
        )

    empty_week = F.array_repeat(F.lit(0), 7)

    def process_week(state: Column, week: Column) -> Column:
        inactive_weeks = F.array_repeat(empty_week, week["silent"])
        return F.aggregate(
            inactive_weeks, update_state(state, week["days"]), update_state
        )

    return F.aggregate(weeks, build_state(F.lit(0), F.lit(0), empty_week), process_week)


def dau_forecast(
    users: DataFrame,
    events: DataFrame,
    days: int = 28,
    holdout_days: int = 28,
    by: str = "channel",
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Forecast each segment's DAU for `days` days after the cutoff.

    The forecast is the projected weekly total times the day-of-week share. Both are exponentially
    smoothed over the segment's full history.
    """
    cutoff = F.date_sub(collect_log_end_date(events, as_of), holdout_days)
    masks = build_day_masks(filter_engagement_events(events, vocabulary)).join(
        users, "user_id"
    )
    days_ahead, week = F.col("ahead"), F.col("week")
    # Week 0 ends on the cutoff date.
    calendar_columns = {
        "week": F.ceil(days_ahead / 7).cast("int"),
        "weekday": F.pmod(days_ahead - 1, F.lit(7)),
    }
    next_week = F.least(
        F.lead(week).over(Window.partitionBy(by).orderBy(week)), F.lit(1)
    )
    # Each segment's series is an array with one entry per active week, so the date range bounds its size.
    series = (
        explode_day_masks(masks)
        .withColumn("ahead", F.datediff("activity_date", cutoff))
        .withColumns(calendar_columns)
        .groupBy(by, "week")
        .agg(
            F.array(*[F.count_if(F.col("weekday") == day) for day in range(7)]).alias(
                "days"
            )
        )
        .withColumn(
            "entry", F.struct(week, "days", (next_week - week - 1).alias("silent"))
        )
        .groupBy(by)
        .agg(
            F.sort_array(F.collect_list(F.when(week <= 0, F.col("entry")))).alias(
                "past"
            ),
            F.collect_list(F.when(week > 0, F.struct(week, "days"))).alias("later"),
        )
        .filter(F.size("past") > 0)
    )
    fitted = series.select(by, "later", _smooth_weekly_totals(series.past).alias("fit"))
    damped_trend = (
        F.col("fit.trend") * _DAMPING * (1 - F.pow(_DAMPING, week)) / (1 - _DAMPING)
    )
    weekday_total = F.aggregate("fit.weekdays", F.lit(7.0), lambda acc, x: acc + x)
    weekday_share = (F.get("fit.weekdays", "weekday") + 1) / weekday_total
    actual = zero_if_null(
        F.get(F.try_element_at(F.map_from_entries("later"), week), "weekday")
    )
    horizon = fitted.withColumn(
        "ahead", F.explode(ascending_sequence(1, F.lit(days)))
    ).withColumns(calendar_columns)
    return horizon.select(
        by,
        F.date_add(cutoff, days_ahead).alias("activity_date"),
        F.when(days_ahead <= holdout_days, actual).alias("actual_dau"),
        (
            F.greatest(F.col("fit.level") + damped_trend, F.lit(0.0)) * weekday_share
        ).alias("forecast_dau"),
    )


def cohort_retention_forecast(
    users: DataFrame,
    events: DataFrame,
    months: int = 12,
    holdout_months: int = 3,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Forecast each cohort's retention at unobserved offsets up to `months`.

    The pooled retention curve is scaled by a cohort factor: the smoothed ratio of observed to
    expected activity. Offsets that no cohort has reached are forward-filled with the last pooled rate.
    """
    last_complete_month = F.add_months(
        month_start(collect_log_end_date(events, as_of)), -1
    )
    cutoff = F.add_months(last_complete_month, -holdout_months)
    eligible_users = users.filter(month_start("signup_date") <= cutoff)
    activity = monthly_activity(events, vocabulary)
    triangle = build_retention_triangle(
        eligible_users, activity, F.add_months(cutoff, months)
    )
    months_ahead = F.col(OFFSET_COLUMN) - months_apart(cutoff, "cohort_month")
    cells = triangle.filter(F.col(OFFSET_COLUMN) <= months).withColumn(
        "ahead", months_ahead
    )

    def sum_observed(value: Column) -> Column:
        return F.sum(F.when(F.col("ahead") <= 0, value))

    offset_window = Window.partitionBy(OFFSET_COLUMN)
    cohort_window = Window.partitionBy("cohort_month")
    active = F.col("active_users")
    size = F.col("cohort_users")
    cohort_factor = (
        sum_observed(active).over(cohort_window) + _PRIOR_ACTIVE_MONTHS
    ) / (
        sum_observed(size * F.col("pooled")).over(cohort_window) + _PRIOR_ACTIVE_MONTHS
    )
    pooled_curve = F.last("pooled", ignorenulls=True).over(
        cohort_window.orderBy(OFFSET_COLUMN)
    )
    return (
        cells.withColumn(
            "pooled",
            F.try_divide(
                sum_observed(active).over(offset_window),
                sum_observed(size).over(offset_window),
            ),
        )
        .withColumn(
            "forecast_retention", F.least(pooled_curve * cohort_factor, F.lit(1.0))
        )
        .withColumn(
            "actual_retention", F.when(F.col("ahead") <= holdout_months, active / size)
        )
        .filter(F.col("ahead") > 0)
        .select(
            "cohort_month",
            OFFSET_COLUMN,
            "cohort_users",
            "actual_retention",
            "forecast_retention",
        )
    )
