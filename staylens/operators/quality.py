"""Data quality checks for invalid and late-arriving input that silently distorts metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import month_start
from staylens.functions.event_types import is_event_type
from staylens.functions.rates import zero_if_null, ratio
from staylens.operators.engagement import filter_engagement_events
from staylens.sources import schemas
from staylens.vocabulary import DEFAULT_VOCABULARY, SEGMENTS, Vocabulary


def _unpivot_check_counts(table_name: str, counts: DataFrame) -> DataFrame:
    checks = counts.unpivot("total_rows", None, "check_name", "failing_rows")
    table_name_col = F.lit(table_name).alias("table_name")
    return checks.select("check_name", table_name_col, "failing_rows", "total_rows")


def _count_user_violations(
    users: DataFrame, events: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    signups = (
        events.filter(is_event_type(vocabulary.signup)).select("user_id").distinct()
    )
    has_null_segment = F.greatest(*[F.col(name).isNull() for name in SEGMENTS])
    return users.join(
        signups.withColumn("signed_up", F.lit(True)), "user_id", "left"
    ).agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("signup_date").isNull()).alias("null_signup_date"),
        F.count_if(F.col("signup_month") != month_start("signup_date")).alias(
            "stale_signup_month"
        ),
        F.count_if(has_null_segment).alias("null_segment"),
        F.count_if(F.col("signed_up").isNull()).alias("no_signup_event"),
    )


def _count_event_violations(
    users: DataFrame, events: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("rows"))))

    user_day_counts = (
        events.groupBy(*schemas.EVENTS)
        .agg(F.count("*").alias("rows"))
        .groupBy("user_id", F.to_date("event_time").alias("day"))
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("distinct_rows"),
            count_rows_where(is_event_type(*vocabulary.known_types)).alias(
                "known_rows"
            ),
        )
    )
    accounts = users.select("user_id", "signup_date", F.lit(True).alias("registered"))
    is_anonymous = F.col("user_id").isNull()
    return user_day_counts.join(accounts, "user_id", "left").agg(
        zero_if_null(F.sum("rows")).alias("total_rows"),
        count_rows_where(is_anonymous).alias("null_user_id"),
        count_rows_where(F.col("day").isNull()).alias("null_event_time"),
        count_rows_where(~is_anonymous & F.col("registered").isNull()).alias(
            "unknown_user"
        ),
        zero_if_null(F.sum(F.col("rows") - F.col("known_rows"))).alias("unknown_type"),
        count_rows_where(F.col("day") < F.col("signup_date")).alias("before_signup"),
        zero_if_null(F.sum(F.col("rows") - F.col("distinct_rows"))).alias(
            "repeated_event"
        ),
    )


def input_quality_audit(
    users: DataFrame, events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the failing row count for each check. An input row can fail multiple checks."""
    users = schemas.enforce_schema(users, schemas.USERS, "users")
    events = schemas.enforce_schema(events, schemas.EVENTS, "events")
    user_checks = _unpivot_check_counts(
        "app_users", _count_user_violations(users, events, vocabulary)
    )
    return user_checks.union(
        _unpivot_check_counts(
            "app_events", _count_event_violations(users, events, vocabulary)
        )
    )


def late_arrival_restatement(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Compare each day's DAU as of midnight with its final value including late-arriving events."""
    is_late = F.to_date("received_at") > F.col("activity_date")
    user_days = (
        filter_engagement_events(events, vocabulary)
        .groupBy("activity_date", "user_id")
        .agg(
            F.bool_or(~is_late).alias("was_known"),
            F.count_if(is_late).alias("late_rows"),
        )
    )
    return user_days.groupBy("activity_date").agg(
        F.count_if("was_known").alias("first_reported_dau"),
        F.count("*").alias("final_dau"),
        F.sum("late_rows").alias("late_rows"),
        ratio(F.count_if(~F.col("was_known")), F.count("*")).alias("missed_share"),
    )
