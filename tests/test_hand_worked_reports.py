"""Test reports on small synthetic inputs against manually calculated expected values."""

from datetime import timedelta

import pytest

from staylens.queries.catalog import get_all_queries
from tests.messy_data import write_tables
from tests.support import (
    assert_same_rows,
    parse_date,
    make_event_row,
    rows,
    make_user_row,
)

JAN, FEB, MAR, APR = (parse_date(f"2024-0{month}-01") for month in (1, 2, 3, 4))
ONBOARDED = "onboarding_completed"
KEY_ACTION = "first_key_action"


@pytest.fixture
def report(spark, tmp_path):
    def run_report(
        name: str, events: list[tuple], users: list[tuple] = ()
    ) -> list[tuple]:
        inputs = {
            "app_users": [make_user_row(*u) for u in users],
            "app_events": [make_event_row(*e) for e in events],
        }
        return rows(get_all_queries()[name](spark, write_tables(tmp_path, inputs)))

    return run_report


def make_log_end_event(event_time: str) -> tuple:
    return (None, event_time, "heartbeat")


def make_feature_event(user_id: int, event_time: str, feature: str | None) -> tuple:
    return (user_id, event_time, "feature_used", feature)


def test_north_star_tracker(report):
    users = [(n, "2024-01-31") for n in range(8)] + [
        (n, "2024-02-01") for n in range(8, 16)
    ]
    events = [(n, "2024-02-29") for n in range(8)]
    events += [
        (0, "2024-02-29", ONBOARDED),
        (1, "2024-03-01", ONBOARDED),
        (8, "2024-03-31", KEY_ACTION),
    ]
    # Month 2 of the March cohort is incomplete. For February, z = (0 - 1) / sqrt(1/4 * (1/8 + 1/8)).
    result = report(
        "north_star_tracker",
        [*events, make_log_end_event("2024-04-30")],
        [*users, (16, "2024-03-01")],
    )
    assert result == [
        (JAN, 8, 0.125, 0.0, 1.0, None, None, None),
        (FEB, 8, 0.0, 0.125, 0.0, 1.0, -4.0, "drop"),
    ]


def test_nudge_timing(report):
    events = [(n, "2024-01-01", "signup") for n in range(4)]
    events += [(4, "2024-01-02 00:00:01", "signup")]
    onboarding_times = ["2024-01-01 01:00", "2024-01-15 00:00", "2024-01-15 00:00:01"]
    events += [(n, time, ONBOARDED) for n, time in enumerate(onboarding_times)]
    events += [
        (5, "2024-01-02", "signup"),
        (5, "2024-01-03", ONBOARDED),
        make_log_end_event("2024-01-16"),
    ]
    assert report("nudge_timing", events) == [
        *[(hours, 4, 0.8, 0.5) for hours in (1, 6, 12)],
        *[(hours, 3, 0.6, 0.3333) for hours in (24, 48, 72, 168)],
    ]


def test_idle_return_odds(report):
    def date_at_offset(days: int) -> str:
        return str(JAN + timedelta(days))

    gaps = {1: 7, 2: 8, 3: 97, 4: 98}
    events = [(n, date_at_offset(days)) for n, gap in gaps.items() for days in (0, gap)]
    # User 1's first gap is too short to count as idle, but their trailing inactivity is
    # observed for just long enough to be included.
    result = report(
        "idle_return_odds", [*events, make_log_end_event(date_at_offset(104))]
    )
    assert result == [(7, 4, 2, 0.5), (14, 2, 2, 1.0)]


def test_rolling_active_users(report):
    result = report(
        "rolling_active_users",
        [(1, "2024-01-01"), (2, "2024-01-02"), (2, "2024-02-02")],
    )
    assert len(result) == 33
    assert [result[offset][1:] for offset in (1, 6, 7, 8, 29, 30, 31, 32)] == [
        (1, 2, 2, 0.5),
        (0, 2, 2, 0.0),
        (0, 1, 2, 0.0),
        (0, 0, 2, 0.0),
        (0, 0, 2, 0.0),
        (0, 0, 1, 0.0),
        (0, 0, 0, None),
        (1, 1, 1, 1.0),
    ]


def test_active_user_cube(report):
    users = [(1, None, "Email", "Free", None), (2, None, "Email", "Pro", None)]
    events = [
        (1, "2024-01-01"),
        (1, "2024-01-01 09:00"),
        (1, "2024-01-31"),
        (2, "2024-01-09"),
    ]
    result = report("active_user_cube", [*events, (3, "2024-01-09")], users)
    assert len(result) == 12
    assert [
        row[1:] for row in result if row[1] in ("all", "country", "channel,plan")
    ] == [
        ("all", None, None, None, 2, 3, 1.5),
        ("channel,plan", "Email", "Free", None, 1, 2, 2.0),
        ("channel,plan", "Email", "Pro", None, 1, 1, 1.0),
        ("country", None, None, None, 2, 3, 1.5),
    ]


@pytest.mark.parametrize(("dau", "is_anomaly"), [(14, False), (15, True)])
def test_dau_anomalies(report, dau, is_anomaly):
    monday_counts = zip(
        (str(JAN + timedelta(7 * n)) for n in range(9)), [1, 2, 3, 4, 4, 5, 6, 9, dau]
    )
    events = [
        (n, monday) for monday, user_count in monday_counts for n in range(user_count)
    ]
    assert report("dau_anomalies", events) == [
        (parse_date("2024-02-26"), dau, 4.0, 1.5, is_anomaly)
    ]


def test_power_user_curve(report):
    events = [
        (1, "2024-01-01"),
        (1, "2024-01-02"),
        (1, "2024-01-31 23:59"),
        (1, "2024-02-01"),
    ]
    events += [(2, "2024-01-05"), (2, "2024-01-05"), (3, "2024-01-06")]
    assert report("power_user_curve", events) == [
        (JAN, 1, 2, 3, 1.0),
        (JAN, 3, 1, 1, 0.3333),
        (FEB, 1, 1, 1, 1.0),
    ]


def test_feature_adoption(report):
    events = [
        make_feature_event(1, time, "")
        for time in ("2024-01-31", "2024-02-01", "2024-04-01")
    ]
    events += [
        make_feature_event(2, "2024-02-09", ""),
        make_feature_event(3, "2024-02-09", None),
    ]
    assert report("feature_adoption", events) == [
        (JAN, "", 1, 1, 0, 1.0),
        (FEB, "", 2, 1, 1, 0.6667),
        (APR, "", 1, 0, 0, 1.0),
    ]


def test_user_profiles(report):
    events = [
        make_feature_event(1, "2024-01-01", "b"),
        make_feature_event(1, "2024-01-01", "b"),
        make_feature_event(1, "2024-01-02", "a"),
    ]
    events += [
        make_feature_event(2, "2024-01-01", None),
        (3, "2024-02-15"),
        (3, "2024-02-15", "churned"),
    ]
    end_date = parse_date("2024-02-15")
    assert report("user_profiles", events, [(n, None) for n in (1, 2, 3, 4)]) == [
        (1, JAN, parse_date("2024-01-02"), 2, "a", "active"),
        (2, JAN, JAN, 1, None, "idle"),
        (3, end_date, end_date, 1, "board", "churned"),
        (4, None, None, 0, None, "never_active"),
    ]


def test_day_n_retention(report):
    users = [(1, "2024-01-01"), (2, "2024-01-01"), (3, "2024-01-02")]
    events = [(1, "2024-01-02"), (2, "2024-01-08"), (3, "2024-01-02")]
    assert report("day_n_retention", events, users) == [
        (JAN, 1, 3, 1, 2, 0.3333, 0.6667),
        (JAN, 7, 2, 1, 1, 0.5, 0.5),
    ]


def test_weekly_cohort_retention(report):
    users = [(1, "2024-01-01"), (2, "2024-01-07"), (3, "2024-01-22")]
    events = [(2, "2024-01-01"), (1, "2024-01-15"), (2, "2024-01-21 23:59")]
    assert report("weekly_cohort_retention", events, users) == [
        (JAN, 0, 2, 1, 0.5),
        (JAN, 1, 2, 0, 0.0),
        (JAN, 2, 2, 2, 1.0),
    ]


def test_key_action_retention_lift(report):
    events = [
        (1, "2024-01-08 23:59", KEY_ACTION),
        (2, "2024-01-09", KEY_ACTION),
        make_log_end_event("2024-04-30"),
    ]
    users = [(n, "2024-01-01") for n in (1, 2, 3)]
    result = report(
        "key_action_retention_lift",
        [*events, (1, "2024-02-01"), (2, "2024-02-29")],
        users,
    )
    assert result == [("Free", 1, 1, 2, 1.0, 0.5, 2.0)]


def test_early_feature_retention(report):
    users = [*[(n, "2024-01-01") for n in (1, 2, 3)], (4, "2024-01-02")]
    events = [
        (1, "2024-01-01"),
        (1, "2024-01-07"),
        (1, "2024-01-08"),
        (1, "2024-02-29"),
    ]
    events += [
        (2, "2024-01-03"),
        (2, "2024-01-30"),
        (3, "2024-01-31"),
        (4, "2024-01-03"),
    ]
    assert report("early_feature_retention", events, users) == [
        ("board", 1, 2, 0.5, 1.0),
        ("board", 2, 1, 1.0, 0.5),
    ]


def test_channel_scorecard(report):
    users = [(1, "2024-01-31"), (2, "2024-02-01"), (3, None, None)]
    events = [
        (1, None, KEY_ACTION),
        (1, "2024-02-01"),
        (3, None, "churned"),
        make_log_end_event("2024-03-31"),
    ]
    assert report("channel_scorecard", events, users) == [
        (None, 1, 0.0, 0.0, 0.7935, None, 1.0),
        ("Social", 2, 0.5, 0.0945, 0.9055, 1.0, 0.0),
    ]


def test_referral_behavior_gap(report):
    users = [
        (1, "2024-01-01", "Referral"),
        (2, "2024-01-01", "Referral"),
        (3, "2024-01-01", None),
    ]
    events = [
        make_feature_event(1, "2024-01-07", "a"),
        make_feature_event(1, "2024-01-01", "b"),
        make_feature_event(2, "2024-01-08", "a"),
    ]
    events += [
        make_feature_event(3, "2024-01-02", "a"),
        make_feature_event(3, "2024-01-02", "c"),
    ]
    assert report(
        "referral_behavior_gap", events, [*users, (4, "2024-01-03", "Email")]
    ) == [
        (None, "a", 1.0, 0.5, 2.0),
        (None, "b", 0.0, 0.5, 0.0),
    ]


def test_segment_churn(report):
    events = [
        (1, "2024-01-05"),
        (2, "2024-01-05"),
        (3, "2024-01-05"),
        (1, "2024-03-05"),
    ]
    events += [
        (2, "2024-02-29", "churned"),
        (3, "2024-03-01", "churned"),
        (9, "2024-03-01", "churned"),
    ]
    result = report("segment_churn", events, [(n, None, None) for n in (1, 2, 3)])
    assert len(result) == 6
    assert result[:2] == [
        ("channel", None, JAN, 3, None, 0, None),
        ("channel", None, MAR, 1, 3, 1, 0.3333),
    ]


def test_churn_survival(report):
    users = [(1, "2024-01-01"), (2, "2024-01-01"), (3, "2024-01-01"), (4, "2024-01-02")]
    churn_times = {1: "2024-01-01", 2: "2024-01-11", 4: "2024-01-01"}
    result = report(
        "churn_survival",
        [(n, time, "churned") for n, time in churn_times.items()],
        users,
    )
    assert_same_rows(result, [("Free", 0, 4, 1, 0.75), ("Free", 10, 2, 1, 0.375)])


def test_funnel_cube(report):
    events = [
        (1, None, "signup"),
        (1, None, "signup"),
        (2, None, KEY_ACTION),
        (2, None),
        (9, None),
    ]
    result = report("funnel_cube", events, [(1, "2024-01-31"), (2, None)])
    assert len(result) == 24
    assert [row for row in result if row[0] in ("all", "cohort_month")] == [
        ("all", None, None, None, None, 2, 1, 0, 1, 1),
        ("cohort_month", None, None, None, None, 1, 0, 0, 1, 1),
        ("cohort_month", JAN, None, None, None, 1, 1, 0, 0, 0),
    ]


def test_time_to_activation(report):
    events = [(n, "2024-01-02", "signup") for n in range(10)] + [
        (0, "2024-01-01", KEY_ACTION)
    ]
    events += [(n, f"2024-01-02 00:00:{n + 1:02}.9", ONBOARDED) for n in range(10)]
    assert report("time_to_activation", events, [(n, None) for n in range(10)]) == [
        ("Social", KEY_ACTION, 1, 0, 0),
        ("Social", ONBOARDED, 10, 5, 9),
    ]


def test_dropoff_last_steps(report):
    events = [(n, None, "signup") for n in (1, 2, 3, 4)]
    events += [(2, None, ONBOARDED), (4, None, KEY_ACTION)]
    events += [
        make_feature_event(2, "2024-01-01", "a"),
        (2, "2024-01-02", "session_start", "a"),
    ]
    events += [
        make_feature_event(2, "2024-01-02", None),
        make_feature_event(2, "2024-01-02", "z"),
    ]
    assert report("dropoff_last_steps", events) == [
        (0, None, None, 2, 0.6667),
        (1, "feature_used", "z", 1, 0.3333),
    ]


def test_late_arrival_restatement(report):
    arrivals = [
        (1, "2024-01-01 23:59:59"),
        (1, "2024-01-02"),
        (2, "2024-01-02"),
        (3, "2023-12-31"),
    ]
    events = [
        (*make_feature_event(n, "2024-01-01", None), received_at)
        for n, received_at in arrivals
    ]
    assert report("late_arrival_restatement", events) == [(JAN, 2, 3, 2, 0.3333)]


def test_input_quality_audit(report):
    users = [(1, "2024-01-02", ""), (2, None, None)]
    events = [
        (1, "2024-01-02", "signup"),
        (1, "2024-01-01 23:59"),
        (9, "2024-01-02", "Signup"),
    ]
    result = report("input_quality_audit", [*events, *[(None, None)] * 3], users)
    assert {name: (failing, total) for name, _, failing, total in result} == {
        "null_signup_date": (1, 2),
        "stale_signup_month": (0, 2),
        "null_segment": (1, 2),
        "no_signup_event": (1, 2),
        "null_user_id": (3, 6),
        "null_event_time": (3, 6),
        "unknown_user": (1, 6),
        "unknown_type": (1, 6),
        "before_signup": (1, 6),
        "repeated_event": (2, 6),
    }


def test_slicer_retention_measures(report):
    users = [
        (1, "2024-01-01"),
        (2, "2024-01-31"),
        (3, "2024-01-31", None),
        (4, "2024-02-01"),
        (5, None),
    ]
    result = report(
        "slicer_retention_measures", [(1, "2024-02-01"), (4, "2024-03-31")], users
    )
    assert_same_rows(
        [row for row in result if row[0] in ("all", "channel")],
        [
            ("all", None, None, None, 4, 2, 0, (0.3333 + 1) / 2, None),
            ("channel", None, None, None, 1, 0, 0, None, None),
            ("channel", "Social", None, None, 3, 2, 0, (0.5 + 1) / 2, None),
        ],
    )
