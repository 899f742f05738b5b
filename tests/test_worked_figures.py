"""Tests for rates and report text against hand-calculated values for realistic counts."""

from staylens.operators import activity, churn, cohorts, funnel, kpis
from tests.support import parse_date, make_events_df, rows, table, make_users_df


def make_user_events(
    num_users: int, event_time: str | None, event_type: str = "session_start"
) -> list[tuple]:
    return [(user_id, event_time, event_type) for user_id in range(num_users)]


def test_stickiness_and_churn(spark):
    events_df = make_events_df(
        spark,
        *make_user_events(465, "2026-02-10"),
        *make_user_events(369, "2026-03-10"),
        *make_user_events(61, "2026-03-31"),
        *make_user_events(86, "2026-03-15", "churned"),
    )
    assert rows(activity.stickiness(events_df))[-1][1:] == (
        61,
        parse_date("2026-03-01"),
        369,
        0.1653,
    )
    assert rows(churn.churn_summary(events_df))[-1][1:] == (369, 86, 465, 0.1849)


def test_cohort_retention_for_first_four_months(spark):
    users_df = make_users_df(
        spark, *[(user_id, "2024-01-15") for user_id in range(103)]
    )
    monthly_counts = enumerate((77, 74, 56, 54), start=1)
    events = [
        event
        for month, count in monthly_counts
        for event in make_user_events(count, f"2024-0{month}-20")
    ]
    retention_df = cohorts.cohort_retention(users_df, make_events_df(spark, *events))
    assert [row[-1] for row in rows(retention_df)] == [0.7476, 0.7184, 0.5437, 0.5243]


def test_recent_cohort_retention_averages_latest_six_cohorts(spark):
    rates = [0.1, 0.7411, 0.6535, 0.6887, 0.6632, 0.6792, 0.789]
    schema = {
        "cohort_month": "date",
        "months_since_signup": "int",
        "retention_rate": "double",
    }
    retention_rows = [
        (parse_date(f"2025-0{month}-01"), 1, rate)
        for month, rate in enumerate(rates, start=1)
    ]
    assert rows(
        cohorts.recent_cohort_retention(table(spark, schema, retention_rows))
    ) == [(6, 0.70245)]


def test_activation_funnel_and_insight_facts(spark):
    channel_counts = {
        "Email": (260, 124),
        "Organic Search": (862, 429),
        "Paid Search": (542, 253),
        "Referral": (425, 279),
        "Social": (411, 179),
    }
    users = [
        (channel, i < num_activated)
        for channel, (num_users, num_activated) in channel_counts.items()
        for i in range(num_users)
    ]
    users_df = make_users_df(
        spark, *[(user_id, None, channel) for user_id, (channel, _) in enumerate(users)]
    )
    events_df = make_events_df(
        spark,
        *make_user_events(2500, None, "signup"),
        *make_user_events(1871, None, "onboarding_completed"),
        *[
            (user_id, None, "first_key_action")
            for user_id, (_, is_activated) in enumerate(users)
            if is_activated
        ],
        *make_user_events(2490, None),
    )
    overall_funnel = rows(funnel.activation_funnel(users_df, events_df))[:4]
    assert [step[4] for step in overall_funnel] == [1.0, 0.7484, 0.5056, 0.996]
    reports = kpis.CoreReports.of(users_df, events_df)
    facts = {row[0]: row[1:] for row in rows(kpis.insight_facts(reports))}
    assert facts["total_users"] == (None, 2500, "2,500")
    assert facts["key_action_dropoff"] == (None, 0.4944, "49.4%")
    assert facts["weakest_channel"] == ("Social", 0.4355, "43.5%")
    assert facts["strongest_channel"] == ("Referral", 0.6565, "65.6%")
    assert facts["latest_dau"] == (None, None, None)
