"""Statistical and ML model queries. Predictions are returned alongside the holdout actuals."""

from pyspark.sql import DataFrame, SparkSession

from staylens.models import (
    causal,
    churn_risk,
    clusters,
    decay,
    forecasts,
    markov,
    priorities,
    propensity,
    raking,
    suggestions,
)
from staylens.sources import tables


def lifecycle_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each plan's active, idle and churned users over the next twelve months."""
    return markov.lifecycle_projection(*tables.read_users_and_events(spark, data_dir))


def journey_activation_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching the first key action from each feature."""
    return markov.journey_activation_odds(tables.events(spark, data_dir))


def mix_adjusted_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-1 retention per cohort, reweighted to a fixed channel, plan and country mix."""
    return raking.mix_adjusted_retention(*tables.read_users_and_events(spark, data_dir))


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active user's risk of 45 days of inactivity, as of 45 days before the log ends."""
    return churn_risk.churn_risk(*tables.read_users_and_events(spark, data_dir))


def activation_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent signup's probability of a key action, as of the end of their first day."""
    return propensity.activation_propensity(
        *tables.read_users_and_events(spark, data_dir)
    )


def retention_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the retention score parameters to the input data."""
    return decay.retention_decay_fit(*tables.read_users_and_events(spark, data_dir))


def usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four groups by their distribution of engagement event types."""
    return clusters.usage_clusters(tables.events(spark, data_dir))


def next_best_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three unused features per user, as of 90 days before the log ends."""
    return suggestions.next_best_feature(tables.events(spark, data_dir))


def dau_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each channel's DAU for the last four weeks of the log, training on earlier data."""
    return forecasts.dau_forecast(*tables.read_users_and_events(spark, data_dir))


def cohort_retention_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the rest of each cohort's first year, holding out the last three complete months."""
    return forecasts.cohort_retention_forecast(
        *tables.read_users_and_events(spark, data_dir)
    )


def onboarding_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of onboarding within a day on second-month retention, per channel."""
    return causal.onboarding_causal_effect(
        *tables.read_users_and_events(spark, data_dir)
    )


def retention_action_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank actions and segments by the expected gain in retained users."""
    return priorities.retention_action_priorities(
        *tables.read_users_and_events(spark, data_dir)
    )
