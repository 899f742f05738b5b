"""Headline KPIs derived from the four core reports."""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.display import as_count, as_percent
from staylens.functions.rates import mean_rate
from staylens.operators import activity, churn, cohorts, funnel
from staylens.operators.engagement import is_active_month, user_months
from staylens.operators.shaping import combine_single_rows
from staylens.sources import schemas
from staylens.sources.scratch import materialize, run_concurrently
from staylens.vocabulary import DEFAULT_VOCABULARY, KEY_ACTION, ONBOARDING, Vocabulary

_USER_COLUMNS = schemas.drop_columns(schemas.USERS, "signup_month", "plan", "country")
_COUNT_COLUMNS = ("total_users", "latest_dau", "latest_mau")
_SUMMARY_COLUMNS = (
    *_COUNT_COLUMNS,
    "latest_dau_mau_stickiness",
    "average_month_1_retention",
    "average_month_3_retention",
    "latest_month_churn_rate",
    "first_key_action_conversion",
)
_RECENT_COHORT_COUNT = 6


def get_bitmask_columns(vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> list[str]:
    """Return the day mask and flag columns of the user-month summary.

    Rows for the same user and month can be merged with a bitwise OR of these columns.
    """
    return ["day_mask", "churned", *[stage.column for stage in vocabulary.stages]]


def build_user_month_summary(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY, **extra_aggs: Column
) -> DataFrame:
    """Materialize the user-month aggregates needed by the core reports in one scan of the log."""
    events = schemas.enforce_schema(events, schemas.MINIMAL_EVENTS, "events")
    columns = [
        "user_id",
        "activity_month",
        *get_bitmask_columns(vocabulary),
        *extra_aggs,
    ]
    return materialize(user_months(events, vocabulary, **extra_aggs).select(columns))


@dataclass(frozen=True)
class CoreReports:
    """The activity, retention, churn and activation funnel reports, plus the user count."""

    user_count: DataFrame
    daily: DataFrame
    retention: DataFrame
    churn: DataFrame
    funnel: DataFrame

    @classmethod
    def of(
        cls,
        users: DataFrame,
        events: DataFrame,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ) -> "CoreReports":
        """Validate the input schemas and build the reports from a single scan of the log."""
        users = schemas.enforce_schema(users, _USER_COLUMNS, "users")
        return cls.from_ledger(
            users, build_user_month_summary(events, vocabulary), vocabulary
        )

    @classmethod
    def from_ledger(
        cls,
        users: DataFrame,
        user_months: DataFrame,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ) -> "CoreReports":
        """Build the reports from the output of `build_user_month_summary`."""
        stage_flags = funnel.join_stage_flags(
            users.select("user_id", "channel"), user_months, vocabulary
        )
        return cls(
            user_count=users.agg(F.count("*").alias("total_users")),
            daily=activity.build_daily_series(user_months),
            retention=cohorts.retention_from_activity(
                users, user_months.filter(is_active_month())
            ),
            churn=churn.to_churn_summary(churn.build_churn_series(user_months)),
            funnel=funnel.build_long_funnel(stage_flags, "channel", vocabulary),
        )

    def materialized(self) -> "CoreReports":
        """Return a copy with each report materialized, to avoid recomputation on repeated reads."""
        writes = [
            partial(materialize, getattr(self, field.name)) for field in fields(self)
        ]
        return CoreReports(*run_concurrently(self.daily.sparkSession, writes))


def _overall_stage_value(stage: str, column: str) -> Column:
    is_stage_total = (F.col("segment") == funnel.ALL_USERS) & (F.col("stage") == stage)
    return F.max(F.when(is_stage_total, F.col(column)))


def _compute_headline_metrics(reports: CoreReports) -> DataFrame:
    """Return all headline metrics in a single row, aggregating each report once.

    Spark prunes any columns that the caller does not use.
    """
    recency_window = Window.partitionBy(cohorts.OFFSET_COLUMN).orderBy(
        F.desc("cohort_month")
    )
    is_recent = F.row_number().over(recency_window) <= _RECENT_COHORT_COUNT
    recent_rate = F.when(is_recent, cohorts.rate_at_offset(1))
    return combine_single_rows(
        reports.user_count,
        reports.daily.agg(
            F.max_by("dau", "activity_date").alias("latest_dau"),
            F.max_by("mau", "activity_date").alias("latest_mau"),
            F.max_by("dau_mau_stickiness", "activity_date").alias(
                "latest_dau_mau_stickiness"
            ),
        ),
        reports.retention.withColumn("recent_rate", recent_rate).agg(
            mean_rate(cohorts.rate_at_offset(1)).alias("average_month_1_retention"),
            mean_rate(cohorts.rate_at_offset(3)).alias("average_month_3_retention"),
            mean_rate("recent_rate", rounded=False).alias("recent_month_1_retention"),
        ),
        reports.churn.agg(
            F.max_by("churn_rate", "activity_month").alias("latest_month_churn_rate")
        ),
        reports.funnel.agg(
            _overall_stage_value(KEY_ACTION, "conversion_from_signup").alias(
                "first_key_action_conversion"
            ),
            _overall_stage_value(ONBOARDING, "conversion_from_signup").alias(
                "onboarding_rate"
            ),
            _overall_stage_value(KEY_ACTION, "dropoff_rate_from_signup").alias(
                "key_action_dropoff"
            ),
            *funnel.segment_extreme_exprs(),
        ),
    )


def kpi_summary(reports: CoreReports) -> DataFrame:
    """Return eight KPIs in one row. "Latest" is the last period with engagement, even if partial."""
    return _compute_headline_metrics(reports).select(*_SUMMARY_COLUMNS)


def insight_facts(reports: CoreReports) -> DataFrame:
    """Return the thirteen metrics used in written insights, as numeric values and display text."""

    def build_metric_struct(
        metric: str, value_col: str, segment_col: str | None = None
    ) -> Column:
        formatter = as_count if metric in _COUNT_COLUMNS else as_percent
        return F.struct(
            F.lit(metric).alias("metric"),
            (F.col(segment_col) if segment_col else F.lit(None).cast("string")).alias(
                "segment"
            ),
            F.col(value_col).cast("double").alias("value"),
            formatter(F.col(value_col)).alias("display"),
        )

    extra_metrics = (
        "recent_month_1_retention",
        "onboarding_rate",
        "key_action_dropoff",
    )
    metric_structs = [
        build_metric_struct(name, name) for name in (*_SUMMARY_COLUMNS, *extra_metrics)
    ]
    metric_structs.append(
        build_metric_struct("weakest_channel", "weakest_conversion", "weakest_segment")
    )
    metric_structs.append(
        build_metric_struct(
            "strongest_channel", "strongest_conversion", "strongest_segment"
        )
    )
    return _compute_headline_metrics(reports).select(F.inline(F.array(*metric_structs)))


def dashboard_measures(summary: DataFrame, retention: DataFrame) -> DataFrame:
    """Return the seven dashboard measures, unrounded. Filter the inputs to apply a dashboard filter."""
    return combine_single_rows(
        summary.agg(
            *[F.max(name).alias(name) for name in _COUNT_COLUMNS],
            F.try_divide(F.max("latest_dau"), F.max("latest_mau")).alias(
                "dau_mau_stickiness"
            ),
            F.max("latest_month_churn_rate").alias("latest_month_churn_rate"),
        ),
        retention.agg(
            mean_rate(cohorts.rate_at_offset(1), rounded=False).alias(
                "month_1_retention"
            ),
            mean_rate(cohorts.rate_at_offset(3), rounded=False).alias(
                "month_3_retention"
            ),
        ),
    )
