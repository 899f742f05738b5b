"""Queries for signup cohort retention and the factors correlated with it."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import cohorts, comparisons, panel, thresholds
from staylens.sources import tables
from staylens.sources.extracts import write_extract
from staylens.sources.scratch import materialize, create_scratch_folder

HEATMAP_OFFSETS = range(28)


def _load_retention_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.segment_retention(
        *tables.read_users_and_events(spark, data_dir), by=()
    )


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's signup cohort and segments."""
    return cohorts.assign_signup_cohorts(tables.users(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each cohort."""
    return cohorts.cohort_sizes(tables.users(spark, data_dir))


def monthly_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signups per month and acquisition channel."""
    return cohorts.monthly_new_users(tables.users(spark, data_dir), by=["channel"])


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-month rows underlying the retention metrics, for drill-down."""
    return cohorts.cohort_activity(*tables.read_users_and_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's retention rate by months since signup."""
    return cohorts.cohort_retention(*tables.read_users_and_events(spark, data_dir))


def segment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention for each combination of channel, plan and country."""
    return cohorts.segment_retention(*tables.read_users_and_events(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pivoted retention matrix and return it in the fixed heatmap layout."""
    matrix = cohorts.retention_matrix(
        materialize(_load_retention_cells(spark, data_dir))
    )
    stored_matrix = write_extract(
        matrix, create_scratch_folder(spark, "matrix"), "cohort_retention_matrix"
    )
    return cohorts.to_heatmap_rows(stored_matrix, HEATMAP_OFFSETS)


def retention_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's retention at months 1, 3 and 6."""
    return cohorts.retention_milestones(_load_retention_cells(spark, data_dir))


def average_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean month-1 and month-3 retention across cohorts."""
    return cohorts.average_retention(_load_retention_cells(spark, data_dir))


def slicer_retention_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-1 and month-3 retention for every setting of the channel, plan and country slicers."""
    return cohorts.slicer_retention_measures(
        *tables.read_users_and_events(spark, data_dir)
    )


def recent_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean month-1 retention across the six most recent cohorts."""
    return cohorts.recent_cohort_retention(_load_retention_cells(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall retention curve across all cohorts."""
    return cohorts.retention_curve(*tables.read_users_and_events(spark, data_dir))


def day_n_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention at 1, 7, 30 and 90 days after signup."""
    return cohorts.day_n_retention(*tables.read_users_and_events(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, zero-filling observed weeks with no activity."""
    return cohorts.weekly_cohort_retention(
        *tables.read_users_and_events(spark, data_dir)
    )


def user_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and month since signup, including inactive months."""
    return panel.user_month_panel(*tables.read_users_and_events(spark, data_dir))


def retention_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected and observed activity for each user-month."""
    return panel.retention_score(*tables.read_users_and_events(spark, data_dir))


def key_action_retention_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention lift for users with a first-week key action, per plan."""
    return comparisons.key_action_retention_lift(
        *tables.read_users_and_events(spark, data_dir)
    )


def early_feature_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between first-week feature usage and second-month retention."""
    return comparisons.early_feature_retention(
        *tables.read_users_and_events(spark, data_dir)
    )


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare acquisition channels on activation, retention and churn."""
    return comparisons.channel_scorecard(*tables.read_users_and_events(spark, data_dir))


def referral_behavior_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in first-week feature adoption between referred users and other channels."""
    return comparisons.referral_behavior_gap(
        *tables.read_users_and_events(spark, data_dir)
    )


def north_star_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each cohort's month-1 retention differs significantly from the previous six."""
    return thresholds.north_star_tracker(*tables.read_users_and_events(spark, data_dir))
