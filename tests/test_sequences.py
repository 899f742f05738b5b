"""Test edge cases of order-dependent metrics on the default and skew-handling code paths."""

from datetime import timedelta

import pytest

from staylens.operators import (
    accounts,
    churn,
    funnel,
    habits,
    histories,
    journeys,
    sessions,
)
from staylens.operators.percentiles import exact_percentiles
from staylens.sources import schemas
from tests.support import (
    parse_timestamp,
    parse_date,
    make_events_df,
    rows,
    table,
    make_users_df,
)


@pytest.fixture(params=["ordinary", "flooding"])
def either_route(request, monkeypatch):
    if request.param == "flooding":
        monkeypatch.setattr(histories, "FLOOD_ROWS", 0)


def test_sessions_span_midnight_and_gaps_equal_to_timeout(spark, either_route):
    events = make_events_df(
        spark,
        (1, "2024-01-31 23:40", "feature_used", "a"),
        (1, "2024-01-31 23:40", "feature_used", "a"),
        (1, "2024-02-01 00:10", "session_start", None),
        (1, "2024-02-01 00:40", "feature_used", "a"),
        (1, "2024-02-01 00:55", "churned"),
        (1, "2024-02-01 01:10:00.000001", "feature_used", ""),
    )
    assert rows(sessions.user_sessions(events)) == [
        (
            1,
            parse_timestamp("2024-01-31 23:40"),
            parse_timestamp("2024-02-01 00:40"),
            3,
            1,
        ),
        (
            1,
            parse_timestamp("2024-02-01 01:10:00.000001"),
            parse_timestamp("2024-02-01 01:10:00.000001"),
            1,
            1,
        ),
    ]
    assert rows(sessions.pauses(events)) == [(1, 1800)]
    assert rows(sessions.user_sessions(events, timedelta(hours=2)), "event_count") == [
        (4,)
    ]


def test_transitions_span_long_gaps_and_break_ties_by_lifecycle_order(
    spark, either_route
):
    events = make_events_df(
        spark,
        (1, "1969-12-31 23:59", "feature_used"),
        (1, "1969-12-31 23:59", "signup"),
        (1, "2024-06-01", "churned"),
        (2, "2024-06-01", "signup"),
    )
    assert rows(journeys.step_transitions(events)) == [
        ("churned", "end", 1, 1, 1.0),
        ("feature_used", "churned", 1, 1, 1.0),
        ("signup", "end", 1, 1, 0.5),
        ("signup", "feature_used", 1, 1, 0.5),
    ]


def test_first_session_ends_at_first_gap_exceeding_timeout(spark, either_route):
    times = ("10:00", "10:30", "11:01", "11:02")
    events = make_events_df(
        spark,
        *[(1, f"2024-06-01 {time}", "report_viewed") for time in times],
        (1, "2024-06-01 10:00", "feature_used"),
        (1, None, "first_key_action"),
    )
    expected_path = "feature_used>report_viewed>report_viewed"
    assert rows(journeys.first_session_paths(events)) == [(expected_path, 1, 1, 1.0)]


def test_ordered_funnel_enforces_stage_order_with_inclusive_deadline(spark):
    initial_steps = [
        ("2024-06-01 09:00", "signup"),
        ("2024-06-01 10:00", "first_key_action"),
        ("2024-06-02 10:00", "onboarding_completed"),
    ]
    events = make_events_df(
        spark,
        *[(user_id, *step) for user_id in (1, 2) for step in initial_steps],
        (1, "2024-06-15 09:00", "first_key_action"),
        (1, "2024-06-15 09:00:00.000001", "feature_used"),
        (2, "2024-06-03", "feature_used"),
    )
    funnel_df = funnel.ordered_funnel(
        make_users_df(spark, (1, None, None), (2, None, None)), events
    )
    assert rows(funnel_df) == [
        (None, 1, 2, None),
        (None, 2, 2, 1.0),
        (None, 3, 1, 0.5),
        (None, 4, 0, 0.0),
    ]


def test_ordered_funnel_checks_intraday_events_when_day_spans_remaining_window(spark):
    steps = [("2024-06-01 12:00", "signup"), ("2024-06-02", "onboarding_completed")]
    steps += [
        ("2024-06-15 10:00", "first_key_action"),
        ("2024-06-15 09:00",),
        ("2024-06-15 13:00",),
    ]
    common_events = [(user_id, *step) for user_id in (1, 2) for step in steps]
    events = make_events_df(spark, *common_events, (1, "2024-06-15 12:00"))
    funnel_df = funnel.ordered_funnel(
        make_users_df(spark, (1, None), (2, None)), events
    )
    assert rows(funnel_df, "stage_order", "users") == [(1, 2), (2, 2), (3, 2), (4, 1)]


def test_configured_funnel_supports_any_number_of_stages(spark):
    stages = [("long", 10 * n, "feature_used", f"step {n}") for n in range(130)]
    event_rows = [
        (user_id, None, "feature_used", f"step {n}")
        for user_id in (1, 2)
        for n in range(130)
    ]
    event_rows.remove((2, None, "feature_used", "step 63"))
    stages_df = table(spark, schemas.FUNNEL_STAGES, stages)
    result = rows(
        funnel.configured_funnels(make_events_df(spark, *event_rows), stages_df)
    )
    assert [row[2:] for row in result] == [(2, 2, 1.0)] * 63 + [(1, 1, 0.5)] + [
        (2, 1, 0.5)
    ] * 66


def test_longest_streak_spans_months_and_breaks_ties_by_earliest_start(spark):
    active_days = ("2024-02-29", "2024-03-01", "2024-03-03", "2024-03-04", "2024-03-09")
    events = make_events_df(spark, *[(1, day) for day in active_days])
    assert rows(habits.activity_streaks(events)) == [
        (1, 3, 2, parse_date("2024-02-29"), 1)
    ]


def test_reactivation_requires_activity_strictly_after_churn(spark):
    events = make_events_df(
        spark,
        *[(user_id, "2024-06-30 12:00", "churned") for user_id in (1, 2, 3)],
        (1, "2024-06-30 12:00"),
        (2, "2024-06-30 12:01"),
        (3, "2024-07-31 00:00"),
    )
    assert rows(churn.churn_reactivation(events)) == [
        (parse_date("2024-06-01"), 3, 2, 1, 0.6667, 15.5)
    ]


@pytest.fixture
def updates(spark):
    changes = [
        (5, "2024-06-02 10:00", False, "Free"),
        (1, "2024-06-03 10:00", False, "Starter"),
        (2, "2024-06-03 10:00", False, "Pro"),
        (4, "2024-06-03 12:00", True, "Pro"),
        (3, "2024-07-01 00:00", False, "Pro"),
    ]
    cdc_rows = [
        (n, 1, parse_timestamp(time), is_deleted, None, None, plan, None)
        for n, time, is_deleted, plan in changes
    ]
    return table(spark, schemas.USER_UPDATES, cdc_rows * 2)


def test_plan_history_splits_same_plan_periods_at_deletion(spark, updates):
    assert rows(accounts.plan_history(make_users_df(spark, (1, None)), updates)) == [
        (1, 1, "Free", None, parse_timestamp("2024-06-03 10:00")),
        (
            1,
            2,
            "Pro",
            parse_timestamp("2024-06-03 10:00"),
            parse_timestamp("2024-06-03 12:00"),
        ),
        (1, 3, "Pro", parse_timestamp("2024-07-01"), None),
    ]


def test_user_update_applies_to_events_at_or_after_its_timestamp(spark, updates):
    times = (
        "2024-06-03 09:59",
        "2024-06-03 10:00",
        "2024-06-03 12:00",
        "2024-07-01",
        "2024-09-09",
    )
    events = make_events_df(spark, *[(1, time) for time in times], (2, "2024-06-03"))
    active_by_plan_df = accounts.active_users_by_plan_held(
        make_users_df(spark, (1, None)), events, updates
    )
    assert rows(active_by_plan_df) == [
        (parse_date("2024-06-01"), "Free", 1, 1),
        (parse_date("2024-06-01"), "Pro", 1, 1),
        (parse_date("2024-07-01"), "Pro", 1, 1),
        (parse_date("2024-09-01"), "Pro", 1, 1),
    ]


@pytest.mark.parametrize("band_width", [1, 7, 10**6])
def test_exact_percentiles_match_nearest_rank_method(spark, band_width):
    groups = {
        None: [n * n % 101 - 20 for n in range(200)],
        "ten": list(range(10)),
        "one": [5],
    }
    input_rows = [
        (group, value) for group, values in groups.items() for value in values
    ]
    percentiles = {f"p{percent}": percent for percent in (1, 50, 90, 100)}
    df = table(spark, {"group": "string", "value": "bigint"}, input_rows)
    result_df = exact_percentiles(df, ["group"], "value", percentiles, band_width)
    assert {row[0]: list(row[2:]) for row in rows(result_df)} == {
        group: [
            sorted(values)[-(-len(values) * p // 100) - 1] for p in percentiles.values()
        ]
        for group, values in groups.items()
    }
