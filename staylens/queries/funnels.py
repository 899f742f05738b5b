"""Signup-to-activation funnel and user journey queries."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import funnel, journeys, thresholds
from staylens.sources import tables


def event_type_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the event types recorded for each user in the event log."""
    return funnel.event_type_flags(tables.events(spark, data_dir))


def engagement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count engagement events for each user in the event log."""
    return funnel.engagement_counts(tables.events(spark, data_dir))


def user_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the funnel stages that each registered user has reached."""
    return funnel.user_stages(*tables.read_users_and_events(spark, data_dir))


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall and per-channel funnel, relative to users with a signup event."""
    return funnel.activation_funnel(*tables.read_users_and_events(spark, data_dir))


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's funnel relative to all its users, sorted by descending drop-off."""
    return funnel.funnel_by_segment(*tables.read_users_and_events(spark, data_dir))


def segment_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels with the lowest and highest conversion to the first key action."""
    return funnel.segment_extremes(activation_funnel(spark, data_dir))


def funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts for any setting of the signup month, channel, plan and country slicers."""
    return funnel.funnel_cube(*tables.read_users_and_events(spark, data_dir))


def configured_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every funnel defined in the `funnel_stages` table."""
    definitions = tables.funnel_stages(spark, data_dir)
    return funnel.configured_funnels(tables.events(spark, data_dir), definitions)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel per channel, requiring stages to occur in order within 14 days."""
    return funnel.ordered_funnel(*tables.read_users_and_events(spark, data_dir))


def time_to_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to onboarding and time to the key action for each channel."""
    return funnel.time_to_activation(*tables.read_users_and_events(spark, data_dir))


def stalled_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who did not complete onboarding within 24 hours of signup."""
    return funnel.stalled_onboarding(tables.events(spark, data_dir))


def nudge_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and unnecessary onboarding nudges for each candidate delay."""
    return thresholds.nudge_timing(tables.events(spark, data_dir))


def first_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening event sequences of first sessions and their key action conversion."""
    return journeys.first_session_paths(tables.events(spark, data_dir))


def step_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition frequencies between event types."""
    return journeys.step_transitions(tables.events(spark, data_dir))


def dropoff_last_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last steps taken by users who dropped off before the key action."""
    return journeys.dropoff_last_steps(tables.events(spark, data_dir))
