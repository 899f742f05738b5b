"""Approximate queries that trade a small, known error for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import estimates
from staylens.sources import tables
from staylens.sources.extracts import write_extract
from staylens.sources.scratch import create_scratch_folder


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users over trailing 1-, 7-, 30- and 90-day windows."""
    return estimates.approx_rolling_active_users(tables.events(spark, data_dir))


def approx_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate users per channel by week, month, quarter and year from persisted daily sketches."""
    daily_sketches = estimates.daily_segment_sketches(
        *tables.read_users_and_events(spark, data_dir)
    )
    stored_sketches = write_extract(
        daily_sketches, create_scratch_folder(spark, "sketches"), "daily_sketches"
    )
    return estimates.roll_up_sketches(stored_sketches)


def approx_month_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active user overlap between each month and every later month."""
    return estimates.approx_month_overlap(tables.events(spark, data_dir))


def approx_return_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time between a user's visits for each plan."""
    return estimates.approx_return_gap_quantiles(
        *tables.read_users_and_events(spark, data_dir)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as bots, with at least 0.2% of a month's engagement events."""
    return estimates.approx_heavy_users(tables.events(spark, data_dir))


def sampled_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the retention curve from a 10% sample of users."""
    return estimates.sampled_retention_curve(
        *tables.read_users_and_events(spark, data_dir)
    )
