"""User activity and engagement queries."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import activity, engagement, habits, sessions
from staylens.sources import schemas, tables
from staylens.sources.extracts import write_extract
from staylens.sources.scratch import create_scratch_folder
from staylens.vocabulary import Vocabulary


def engagement_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all engagement events with their activity date and month, including duplicates."""
    events = engagement.engagement_events(tables.events(spark, data_dir))
    return events.select("user_id", "activity_date", "activity_month")


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which each user was active."""
    return engagement.monthly_activity(tables.events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users per day."""
    return activity.daily_active_users(tables.events(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users per calendar month."""
    return activity.monthly_active_users(tables.events(spark, data_dir))


def stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the DAU/MAU ratio for each day."""
    return activity.stickiness(tables.events(spark, data_dir))


def custom_log_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stickiness for an e-commerce `events` table with custom column and event names."""
    events = tables.read_table(
        spark, data_dir, "events", schemas.MINIMAL_EVENTS, {"event_time": "ts"}
    )
    return activity.stickiness(
        events, Vocabulary(engagement=("click", "view", "purchase"))
    )


def activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DAU and MAU on a continuous date spine for time-series charts."""
    return activity.activity_calendar(tables.events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts over trailing 1-, 7- and 30-day windows."""
    return activity.rolling_active_users(tables.events(spark, data_dir))


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down MAU changes into new, retained, resurrected and lapsed users."""
    return activity.growth_accounting(tables.events(spark, data_dir))


def active_user_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAU and days per user for any setting of the channel, plan and country slicers."""
    return activity.active_user_cube(*tables.read_users_and_events(spark, data_dir))


def dau_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with unusually low or high DAU for their day of the week."""
    return activity.dau_anomalies(tables.events(spark, data_dir))


def power_user_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of users by active days per month."""
    return habits.power_user_curve(tables.events(spark, data_dir))


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's streaks of consecutive active days."""
    return habits.activity_streaks(tables.events(spark, data_dir))


def feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's total, new and retained users per month."""
    return habits.feature_adoption(tables.events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps of more than 30 minutes."""
    return sessions.user_sessions(tables.events(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's lifecycle profile for use by messaging tools."""
    profiles = habits.user_profiles(*tables.read_users_and_events(spark, data_dir))
    return write_extract(
        profiles, create_scratch_folder(spark, "profiles"), "user_profiles"
    )
