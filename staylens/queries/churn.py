"""Churn and inactivity queries."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import churn, thresholds
from staylens.sources import tables


def monthly_churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with a churn event per month."""
    return churn.monthly_churned_users(tables.events(spark, data_dir))


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly churn rate, or null if the denominator is zero or missing."""
    return churn.monthly_churn(tables.events(spark, data_dir))


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's monthly churn rate, or 0 if the denominator is zero or missing."""
    return churn.churn_summary(tables.events(spark, data_dir))


def segment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly churn rate of each channel, plan and country."""
    return churn.segment_churn(*tables.read_users_and_events(spark, data_dir))


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered users who have been inactive for at least 45 days."""
    return churn.inactive_users(*tables.read_users_and_events(spark, data_dir))


def idle_return_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user return rates after 7 to 90 days of inactivity."""
    return thresholds.idle_return_odds(tables.events(spark, data_dir))


def churn_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's survival curve: the share of users not churned, by days since signup."""
    return churn.churn_survival(*tables.read_users_and_events(spark, data_dir))


def churn_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reactivated user counts and time to reactivation for each churn month."""
    return churn.churn_reactivation(tables.events(spark, data_dir))
