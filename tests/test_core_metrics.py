"""Tests for the core metric definitions, using an event log small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from staylens import Vocabulary
from staylens.operators import activity, churn, cohorts, funnel, kpis, panel
from tests.support import (
    parse_timestamp,
    parse_date,
    make_events_df,
    rows,
    make_users_df,
)

JANUARY, FEBRUARY, MARCH, APRIL = (
    parse_date(f"2024-0{month}-01") for month in range(1, 5)
)


@pytest.fixture(scope="module")
def users(spark):
    return make_users_df(
        spark,
        (1, "2024-01-31", "Ads", "Pro"),
        (2, "2024-01-10", "Ads"),
        (3, "2024-01-15", "Friend"),
        (4, "2024-02-05", "Friend"),
        (5, "2024-02-20", None),
        (6, "2024-02-25", "Ads"),
    )


@pytest.fixture(scope="module")
def events(spark):
    return make_events_df(
        spark,
        (1, "2024-01-31 00:00", "onboarding_completed"),
        (1, "2024-01-31 10:00", "signup"),
        (1, "2024-01-31 23:59", "session_start"),
        (1, "2024-02-01 00:00", "feature_used"),
        (1, "2024-02-01 00:00", "feature_used"),
        (1, "2024-02-02 00:00", "first_key_action"),
        (1, "2024-04-10 09:00", "report_viewed"),
        (2, "2024-01-10 08:00", "signup"),
        (2, "2024-01-11 08:00", "onboarding_completed"),
        (2, "2024-01-31 12:00", "session_start"),
        (2, "2024-03-15 00:00", "churned"),
        (3, "2024-01-15 09:00", "signup"),
        (3, "2024-02-01 09:00", "project_updated"),
        (3, "2024-04-02 00:00", "churned"),
        (4, "2024-01-20 09:00", "session_start"),
        (4, "2024-02-01 09:00", "session_start"),
        (4, "2024-02-05 09:00", "signup"),
        (4, "2024-02-08 00:00", "onboarding_completed"),
        (5, "2024-02-20 09:00", "signup"),
        (99, "2024-04-10 10:00", "session_start"),
        (None, "2024-04-10 11:00", "session_start"),
    )


def collect_tuples(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_stickiness_counts_unknown_users_but_not_duplicates_or_null_ids(events):
    assert collect_tuples(activity.stickiness(events)) == [
        (parse_date("2024-01-20"), 1, JANUARY, 3, 0.3333),
        (parse_date("2024-01-31"), 2, JANUARY, 3, 0.6667),
        (parse_date("2024-02-01"), 3, FEBRUARY, 3, 1.0),
        (parse_date("2024-04-10"), 2, APRIL, 2, 1.0),
    ]


def test_stickiness_is_null_for_day_with_only_null_ids(spark):
    events = make_events_df(spark, (None, "2024-03-31"), (1, None))
    assert rows(activity.stickiness(events)) == [
        (parse_date("2024-03-31"), 0, MARCH, 0, None)
    ]


def test_activity_calendar_has_no_gaps(events):
    calendar = {row[0]: row[2:] for row in rows(activity.activity_calendar(events))}
    assert len(calendar) == 82
    assert calendar[parse_date("2024-02-29")] == (0, 3)
    assert calendar[parse_date("2024-03-01")] == (0, 0)


def test_growth_accounting_includes_month_without_activity(events):
    assert rows(activity.growth_accounting(events)) == [
        (JANUARY, 3, 3, 0, 0, 0),
        (FEBRUARY, 3, 1, 2, 0, 1),
        (MARCH, 0, 0, 0, 0, 3),
        (APRIL, 2, 1, 0, 1, 0),
    ]


def test_retention_uses_calendar_month_offsets_and_omits_empty_cells(users, events):
    assert collect_tuples(cohorts.cohort_retention(users, events)) == [
        (JANUARY, 0, 3, 2, 0.6667),
        (JANUARY, 1, 3, 2, 0.6667),
        (JANUARY, 3, 3, 1, 0.3333),
        (FEBRUARY, 0, 3, 1, 0.3333),
    ]


def test_retention_matrix_pivots_only_observed_offsets(users, events):
    matrix_df = cohorts.retention_matrix(cohorts.cohort_retention(users, events))
    assert matrix_df.columns == ["cohort_month", "month_0", "month_1", "month_3"]
    assert rows(matrix_df) == [
        (JANUARY, 0.6667, 0.6667, 0.3333),
        (FEBRUARY, 0.3333, None, None),
    ]


def test_pooled_retention_includes_empty_cells_but_unweighted_mean_does_not(
    users, events
):
    assert rows(cohorts.retention_curve(users, events)) == [
        (0, 6, 3, 0.5, 0.5),
        (1, 6, 2, 0.3333, 0.6667),
        (2, 6, 0, 0.0, None),
        (3, 3, 1, 0.3333, 0.3333),
    ]


def test_churn_is_measured_against_previous_active_month(events):
    assert collect_tuples(churn.monthly_churn(events)) == [
        (JANUARY, 3, None, 0, None),
        (FEBRUARY, 3, 3, 0, 0.0),
        (APRIL, 2, 3, 1, 0.3333),
    ]
    assert collect_tuples(churn.churn_summary(events))[0] == (JANUARY, 3, 0, None, 0.0)
    assert rows(churn.monthly_churned_users(events)) == [(MARCH, 1), (APRIL, 1)]


def test_inactivity_threshold_is_inclusive_and_signup_counts_as_activity(users, events):
    inactive_df = churn.inactive_users(users, events)
    assert rows(inactive_df, "user_id", "inactive_days") == [
        (2, 70),
        (3, 69),
        (4, 65),
        (5, 50),
        (6, 45),
    ]


def test_as_of_date_excludes_later_activity(users, events):
    inactive_df = churn.inactive_users(users, events, as_of=parse_date("2024-03-17"))
    assert rows(inactive_df, "user_id", "inactive_days") == [(1, 45), (2, 46), (3, 45)]
    panel_df = panel.user_month_panel(users, events, as_of=parse_date("2024-01-15"))
    assert rows(panel_df) == [(2, JANUARY, 0, 0), (3, JANUARY, 0, 0)]


def test_activation_funnel_ignores_event_order_and_counts_null_channel_only_in_total(
    users, events
):
    stages = collect_tuples(funnel.activation_funnel(users, events))
    assert [stage[0] for stage in stages[::4]] == ["All Users", "Ads", "Friend"]
    assert [stage[3] for stage in stages] == [5, 3, 1, 4, 2, 2, 1, 2, 2, 1, 0, 2]
    assert stages[2] == ("All Users", 3, "First key action", 1, 0.2, 0.8)


def test_funnel_by_segment_divides_by_all_users_in_segment(users, events):
    assert collect_tuples(funnel.funnel_by_segment(users, events)) == [
        (None, 1, 0, 0, 0, 0.0, 0.0, 0.0, 1.0),
        ("Friend", 2, 1, 0, 2, 0.5, 0.0, 1.0, 1.0),
        ("Ads", 3, 2, 1, 2, 0.6667, 0.3333, 0.6667, 0.6667),
    ]


def test_conversion_can_exceed_one_and_is_zero_without_signups(spark):
    users = make_users_df(
        spark, (1, None, "a"), (2, None, "a"), (3, None, "c"), (4, None, "b")
    )
    event_rows = [(user_id, None, "first_key_action") for user_id in (1, 2, 3)]
    funnel_df = funnel.activation_funnel(
        users, make_events_df(spark, (1, None, "signup"), *event_rows)
    )
    key_action_rates = {
        row[0]: row[4:] for row in rows(funnel_df.filter("stage_order = 3"))
    }
    assert (key_action_rates["a"], key_action_rates["c"]) == ((2.0, -1.0), (0.0, 1.0))
    assert rows(funnel.segment_extremes(funnel_df)) == [("b", 0.0, "a", 2.0)]


def test_event_type_flags_support_arbitrary_event_types(spark):
    events = make_events_df(
        spark, (1, None, "a.b"), (2, None, "feature_used"), (3, None, None)
    )
    flags_df = funnel.event_type_flags(events, funnel.get_distinct_event_types(events))
    assert flags_df.columns[1:3] == ["a.b", "feature_used"]
    assert rows(flags_df) == [(1, 1, 0, 0, 0), (2, 0, 1, 1, 1)]
    with pytest.raises(ValueError, match="more than 1"):
        funnel.get_distinct_event_types(events, most=1)


def test_onboarding_at_deadline_or_before_signup_is_not_stalled(events):
    assert rows(funnel.stalled_onboarding(events), "user_id") == [(3,), (4,), (5,)]
    stalled_df = funnel.stalled_onboarding(
        events, as_of=parse_timestamp("2024-02-06 09:00")
    )
    assert rows(stalled_df, "user_id", "onboarded_time") == [(3, None), (4, None)]


def test_key_action_lift_is_added_after_clamping(users, events):
    model = panel.ScoreModel(channel_lifts={"Ads": 0.5})
    scores_df = panel.retention_score(users, events, model).filter(
        "months_since_signup = 0"
    )
    assert dict(rows(scores_df, "user_id", "score")) == pytest.approx(
        {1: 1.0, 2: 0.94, 3: 0.77, 4: 0.77, 5: 0.77, 6: 0.94}
    )


def test_kpi_summary_insight_facts_and_dashboard_measures(users, events):
    reports = kpis.CoreReports.of(users, events)
    summary_df = kpis.kpi_summary(reports)
    assert rows(summary_df) == [(6, 2, 2, 1.0, 0.6667, 0.3333, 0.3333, 0.2)]
    facts = {row[0]: row[1:] for row in rows(kpis.insight_facts(reports))}
    assert len(facts) == 13
    assert facts["total_users"] == (None, 6.0, "6")
    assert facts["strongest_channel"] == ("Ads", 0.5, "50.0%")
    february_df = reports.retention.filter(F.col("cohort_month") == FEBRUARY)
    assert rows(kpis.dashboard_measures(summary_df, february_df)) == [
        (6, 2, 2, 1.0, 0.3333, None, None)
    ]


def test_custom_vocabulary_produces_same_kpis(users, events):
    renamed_df = events.withColumn(
        "event_type", F.upper(F.substring("event_type", 1, 3))
    )
    vocabulary = Vocabulary(("SES", "FEA", "REP", "PRO"), "SIG", "ONB", "FIR", "CHU")
    summary_df = kpis.kpi_summary(kpis.CoreReports.of(users, renamed_df, vocabulary))
    assert rows(summary_df) == [(6, 2, 2, 1.0, 0.6667, 0.3333, 0.3333, 0.2)]
