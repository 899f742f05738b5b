"""Queries that replay the stored event log through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from staylens.sources import tables
from staylens.sources.scratch import create_scratch_folder
from staylens.streaming.ingest import EventIngest
from staylens.streaming.lifecycle import (
    InactivityAlerts,
    OnboardingNudges,
    UserMilestones,
)
from staylens.streaming.metrics import CohortRetention, DailyActiveUsers, MonthlyChurn
from staylens.streaming.sessions import Sessions


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users by day and event type in the cleaned, deduplicated log."""
    job = EventIngest(spark, create_scratch_folder(spark, "ingest"))
    return job.replay(tables.read_received_events(spark, data_dir))


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DAU from events that arrive within 72 hours."""
    job = DailyActiveUsers(spark, create_scratch_folder(spark, "daily-users"))
    return job.replay(tables.read_received_events(spark, data_dir))


def stream_monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active users and churn, including late-arriving events."""
    job = MonthlyChurn(spark, create_scratch_folder(spark, "churn"))
    return job.replay(tables.read_received_events(spark, data_dir))


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention, including late-arriving events."""
    job = CohortRetention(
        tables.users(spark, data_dir), create_scratch_folder(spark, "retention")
    )
    return job.replay(tables.read_received_events(spark, data_dir))


def stream_user_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last timestamps for lifecycle milestones."""
    job = UserMilestones(spark, create_scratch_folder(spark, "milestones"))
    return job.replay(tables.read_received_events(spark, data_dir))


def stream_onboarding_nudges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nudges due to users whose onboarding event was not received within 24 hours."""
    job = OnboardingNudges(spark, create_scratch_folder(spark, "nudges"))
    return job.replay(tables.read_received_events(spark, data_dir))


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed alerts for inactivity gaps of more than 45 days."""
    job = InactivityAlerts(spark, create_scratch_folder(spark, "alerts"))
    return job.replay(tables.read_received_events(spark, data_dir))


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily session counts and duration from events that arrive within 72 hours."""
    job = Sessions(spark, create_scratch_folder(spark, "sessions"))
    return job.replay(tables.read_received_events(spark, data_dir))
