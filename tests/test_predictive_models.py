"""Test predictive models for output rows, holdout accuracy and data leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylens.models import (
    causal,
    churn_risk,
    forecasts,
    priorities,
    propensity,
    suggestions,
)
from staylens.models.logistic import fit_logistic
from staylens.queries import models as queries
from staylens.queries import sql
from staylens.sources import tables
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    connect_duckdb,
    make_events_df,
    rows,
    table,
    make_users_df,
)

LAST_DAY_SQL = f"({sql.statement('last_day')})"


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def compute_roc_auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank()
    is_positive = np.array(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def replace_holdout_with_churn(events, data_dir: str, holdout_days: int):
    """Turn every event in the holdout period into a churn event, preserving the log end date."""
    cutoff = (
        connect_duckdb(data_dir)
        .execute(f"SELECT {LAST_DAY_SQL} - {holdout_days}")
        .fetchone()[0]
    )
    is_holdout = F.to_date("event_time") > F.lit(cutoff)
    event_type = F.when(is_holdout, "churned").otherwise(events.event_type)
    return events.withColumn("event_type", event_type)


def test_logistic_regression_recovers_known_coefficients_with_constant_feature(spark):
    samples = [(0, 1)] * 500 + [(0, 0)] * 2000 + [(1, 1)] * 1000 + [(1, 0)] * 1000
    train_df = table(spark, {"x": "int", "y": "int"}, samples)
    model = fit_logistic(train_df, {"x": F.col("x"), "never": F.lit(0)}, "y")
    assert (model.intercept, model.weights["x"]) == pytest.approx(
        (-np.log(4), np.log(4)), abs=0.01
    )


def test_churn_risk(spark, data_dir):
    result = rows(queries.churn_risk_model(spark, data_dir))
    expected = connect_duckdb(data_dir).execute(f"""
        SELECT user_id, min(ago) FILTER (ago >= 45) - 45 AS idle_days, (min(ago) >= 45)::INT
        FROM (SELECT user_id, {LAST_DAY_SQL} - activity_date AS ago FROM engaged)
        JOIN app_users USING (user_id)
        GROUP BY user_id
        HAVING idle_days < 45
    """)
    assert_same_rows([row[:3] for row in result], expected.fetchall())
    _, idle_days, lapsed, risk = map(np.array, zip(*result))
    assert ((0 <= risk) & (risk <= 1)).all()
    if len(result) >= 1000:
        assert compute_roc_auc(risk, lapsed) > compute_roc_auc(idle_days, lapsed)
        assert np.square(risk - lapsed).mean() < lapsed.var()


def test_churn_risk_is_deterministic_and_has_no_holdout_leakage(spark, sample_dir):
    users, events = tables.read_users_and_events(spark, sample_dir)
    altered_events = replace_holdout_with_churn(events, sample_dir, 45).repartition(5)
    scores = [
        rows(churn_risk.churn_risk(users, df).drop("lapsed"))
        for df in (events, altered_events)
    ]
    assert scores[0] == scores[1]


def test_activation_propensity(spark, data_dir):
    result = rows(queries.activation_propensity_model(spark, data_dir))
    expected = connect_duckdb(data_dir).execute(f"""
        SELECT user_id, ((onboarded_time <= signup_time + INTERVAL 24 HOUR) IS TRUE)::INT,
               ((key_action_time <= signup_time + INTERVAL 336 HOUR) IS TRUE)::INT
        FROM ({sql.statement("stream_user_milestones")})
        JOIN app_users USING (user_id)
        WHERE {LAST_DAY_SQL} - signup_time::DATE BETWEEN 15 AND 180
          AND (key_action_time <= signup_time + INTERVAL 24 HOUR) IS NOT TRUE
    """)
    assert_same_rows([row[:3] for row in result], expected.fetchall())
    _, onboarded, activated, scores = map(np.array, zip(*result))
    assert ((0 <= scores) & (scores <= 1)).all()
    if len(result) >= 1000:
        assert compute_roc_auc(scores, activated) > compute_roc_auc(
            onboarded, activated
        )


def test_propensity_has_no_label_leakage_from_scored_users(spark, sample_dir):
    users, events = tables.read_users_and_events(spark, sample_dir)
    scores = dict(
        rows(propensity.activation_propensity(users, events), "user_id", "propensity")
    )
    is_outcome = events.user_id.isin(list(scores)) & (
        events.event_type == "first_key_action"
    )
    rescored_df = propensity.activation_propensity(
        users, events.where(~is_outcome.eqNullSafe(True))
    )
    assert dict(rows(rescored_df, "user_id", "propensity")) == scores


def test_suggestions_are_complete_exclude_used_features_and_beat_popularity(
    spark, data_dir
):
    train_features = defaultdict(set)
    holdout_features = defaultdict(set)
    usage = connect_duckdb(data_dir).execute(f"""
        SELECT DISTINCT user_id, feature, {LAST_DAY_SQL} - activity_date >= 90
        FROM engaged
        WHERE feature IS NOT NULL
    """)
    for user_id, feature, is_train in usage.fetchall():
        (train_features if is_train else holdout_features)[user_id].add(feature)
    popularity = Counter(
        feature for features in train_features.values() for feature in features
    )
    features_by_popularity = sorted(
        popularity, key=lambda feature: (-popularity[feature], feature)
    )

    suggested = defaultdict(list)
    hits = 0
    baseline_hits = 0
    for user_id, rank, feature, adopted in rows(
        queries.next_best_feature(spark, data_dir)
    ):
        suggested[user_id].append(feature)
        assert rank == len(set(suggested[user_id])) and adopted == (
            feature in holdout_features[user_id]
        )
        hits += adopted
    assert suggested.keys() <= train_features.keys()
    for user_id, features in train_features.items():
        candidates = [
            feature for feature in features_by_popularity if feature not in features
        ]
        assert set(suggested[user_id]) <= set(candidates)
        assert len(suggested[user_id]) == len(candidates[:3])
        baseline_hits += len(holdout_features[user_id].intersection(candidates[:3]))
    assert len(train_features) < 5000 or hits > baseline_hits


def test_suggestions_have_no_holdout_leakage(spark, messy_dir):
    events = tables.events(spark, messy_dir)
    event_dfs = (events, replace_holdout_with_churn(events, messy_dir, 90))
    results = [
        rows(suggestions.next_best_feature(df).drop("adopted")) for df in event_dfs
    ]
    assert results[0] == results[1]


@pytest.mark.parametrize("data", ["messy_dir", "sample_dir", "large_dir"])
def test_dau_forecast(spark, request, data):
    data_dir = request.getfixturevalue(data)
    connection = connect_duckdb(data_dir)
    (cutoff,) = connection.execute(f"SELECT {LAST_DAY_SQL} - 28").fetchone()
    counts = connection.execute("""
        SELECT channel, activity_date, count(DISTINCT user_id)
        FROM engaged JOIN app_users USING (user_id) GROUP BY ALL
    """)
    dau = Counter(
        {(channel, (day - cutoff).days): n for channel, day, n in counts.fetchall()}
    )
    forecast_keys = {
        (channel, horizon)
        for channel, offset in dau
        if offset <= 0
        for horizon in range(1, 29)
    }
    result = rows(queries.dau_forecast(spark, data_dir))
    expected = [
        (channel, cutoff + timedelta(n), dau[channel, n])
        for channel, n in forecast_keys
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= row[3] < np.inf for row in result)
    if sum(row[2] for row in result) >= 1000:
        seasonal_naive_error = sum(
            abs(dau[channel, n] - dau[channel, (n - 1) % 7 - 6])
            for channel, n in forecast_keys
        )
        assert (
            sum(abs(actual - forecast) for *_, actual, forecast in result)
            <= seasonal_naive_error
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_cohort_retention_forecast(spark, sample_root, scale):
    data_dir = str(sample_root / scale)
    baseline = connect_duckdb(data_dir).execute(f"""
        WITH cells AS (
            SELECT cohort_month, months_since_signup, cohort_users,
                   coalesce(active_users, 0) AS active,
                   months_since_signup - date_diff('month', cohort_month, {LAST_DAY_SQL}) + 4 AS ahead
            FROM (SELECT *, unnest(range(1, 13)) AS months_since_signup
                  FROM ({sql.statement("cohort_sizes")}))
            LEFT JOIN ({sql.statement("cohort_retention")})
                 USING (cohort_month, months_since_signup, cohort_users)
        )
        SELECT cohort_month, months_since_signup, cohort_users,
               if(ahead <= 3, active / cohort_users, NULL),
               (SELECT coalesce(sum(active) / sum(cohort_users), 0) FROM cells AS seen
                WHERE seen.ahead <= 0 AND seen.months_since_signup = cells.months_since_signup)
        FROM cells
        WHERE ahead BETWEEN 1 AND months_since_signup
    """)
    expected = sorted(baseline.fetchall())
    result = rows(queries.cohort_retention_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in result], [row[:4] for row in expected])
    assert all(0 <= row[4] <= 1 for row in result)

    def compute_weighted_mae(forecast_rows: list[tuple]) -> float:
        cohort_sizes, actual, forecast = np.array(
            [row[2:] for row in forecast_rows if row[3] is not None]
        ).T
        return np.average(abs(actual - forecast), weights=cohort_sizes)

    assert compute_weighted_mae(result) <= compute_weighted_mae(expected) + 0.01


def test_forecasts_have_no_holdout_leakage(spark, messy_dir):
    users, events = tables.read_users_and_events(spark, messy_dir)
    for forecast_fn, holdout_days, actual_col in [
        (forecasts.dau_forecast, 28, "actual_dau"),
        (forecasts.cohort_retention_forecast, 90, "actual_retention"),
    ]:
        event_dfs = (
            events,
            replace_holdout_with_churn(events, messy_dir, holdout_days),
        )
        original, altered = (
            rows(forecast_fn(users, df).drop(actual_col)) for df in event_dfs
        )
        assert original and original == altered


def test_live_predictions_match_backtests_at_same_cutoff(spark, messy_dir):
    users, events = tables.read_users_and_events(spark, messy_dir)
    (end_date,) = connect_duckdb(messy_dir).execute(f"SELECT {LAST_DAY_SQL}").fetchone()

    live_df = churn_risk.churn_risk(
        users, events, backtest=False, as_of=end_date - timedelta(45)
    )
    assert rows(live_df) == rows(churn_risk.churn_risk(users, events).drop("lapsed"))

    live_df = forecasts.dau_forecast(
        users, events, holdout_days=0, as_of=end_date - timedelta(28)
    )
    backtest_df = forecasts.dau_forecast(users, events)
    assert rows(live_df) == rows(backtest_df.withColumn("actual_dau", F.lit(None)))


def test_causal_estimate_adjusts_for_known_confounder(spark):
    """The Pro plan raises both early onboarding and retention; the true treatment effect is 0.1."""
    rng = random.Random(3)
    user_rows = []
    event_rows = [(None, "2024-06-01")]
    for user_id in range(12_000):
        is_pro = rng.random() < 0.5
        is_early = rng.random() < (0.8 if is_pro else 0.2)
        user_rows.append(
            (
                user_id,
                "2024-01-01",
                "Email" if user_id else None,
                "Pro" if is_pro else None,
            )
        )
        event_rows.append((user_id, "2024-01-01", "signup"))
        event_rows.append(
            (
                user_id,
                "2024-01-02" if is_early else "2024-01-09",
                "onboarding_completed",
            )
        )
        if rng.random() < 0.2 + 0.5 * is_pro + 0.1 * is_early:
            event_rows.append((user_id, "2024-02-15"))
    inputs = make_users_df(spark, *user_rows), make_events_df(spark, *event_rows)
    estimates = causal.onboarding_causal_effect(*inputs).collect()
    assert len(estimates) == 4
    for row in estimates:
        if row.channel is None:
            assert row.effect is None
        else:
            assert row.raw_difference == pytest.approx(0.4, abs=0.03)
            assert row.effect_low < 0.1 < row.effect_high < row.effect_low + 0.06


def test_high_cardinality_confounder_produces_no_spurious_effect(spark):
    rng = random.Random(4)
    user_rows = []
    event_rows = [(None, "2024-06-01")]
    for user_id in range(16_000):
        country_base_rate = 0.1 + 0.8 * (user_id % 40) / 39
        user_rows.append(
            (user_id, "2024-01-01", "Email", "Free", f"Country {user_id % 40}")
        )
        onboarded_time = (
            "2024-01-02" if rng.random() < country_base_rate else "2024-01-09"
        )
        event_rows += [
            (user_id, "2024-01-01", "signup"),
            (user_id, onboarded_time, "onboarding_completed"),
        ]
        if rng.random() < country_base_rate:
            event_rows.append((user_id, "2024-02-15"))
    inputs = make_users_df(spark, *user_rows), make_events_df(spark, *event_rows)
    (estimate,) = causal.onboarding_causal_effect(*inputs).where("is_answer").collect()
    assert estimate.compared_with == "late_onboarders" and estimate.raw_difference > 0.2
    assert -0.04 < estimate.effect_low < 0 < estimate.effect_high < 0.04


def test_dau_forecast_uses_history_older_than_six_months(spark):
    users = make_users_df(spark, *[(user_id, "2023-01-01") for user_id in range(40)])
    weekly_events = [
        (0, str(parse_timestamp("2023-01-02") + timedelta(7 * week)))
        for week in range(40)
    ]
    old_spike_events = [(user_id, "2023-01-03") for user_id in range(40)]
    baseline, with_spike = (
        forecasts.dau_forecast(
            users, make_events_df(spark, *event_rows), days=1, holdout_days=0
        ).first()
        for event_rows in (weekly_events, weekly_events + old_spike_events)
    )
    assert with_spike.forecast_dau > 1.2 * baseline.forecast_dau


def test_causal_estimates_cover_every_eligible_user(spark, messy_dir):
    estimates_df = queries.onboarding_causal_effect(spark, messy_dir)
    counts_df = estimates_df.where("compared_with = 'all_others'")
    expected = connect_duckdb(messy_dir).execute(f"""
        SELECT channel, count(*) FILTER (onboarded_time <= signup_time + INTERVAL 24 HOUR) AS early,
               count(*) - early
        FROM app_users JOIN ({sql.statement("stream_user_milestones")}) USING (user_id)
        WHERE signup_time IS NOT NULL AND signup_date + 59 <= {LAST_DAY_SQL}
        GROUP BY channel
    """)
    assert_same_rows(
        rows(counts_df, "channel", "early_users", "other_users"), expected.fetchall()
    )


def test_priorities_rank_large_underperforming_segment_above_tiny_segment(spark):
    """Only onboarded users are retained. Onboarding rates: Email 90%, Social 30%, Tiny 0%."""
    user_rows, event_rows = [], []
    for channel, user_count, onboarded_count in [
        ("Email", 1000, 900),
        ("Social", 1000, 300),
        ("Tiny", 3, 0),
    ]:
        for index in range(user_count):
            user_id = len(user_rows)
            user_rows.append((user_id, "2024-01-01", channel))
            if index < onboarded_count:
                event_rows += [
                    (user_id, "2024-01-01", "onboarding_completed"),
                    (user_id, "2024-04-15"),
                ]
    inputs = make_users_df(spark, *user_rows), make_events_df(spark, *event_rows)
    first, second = rows(
        priorities.retention_action_priorities(
            *inputs, as_of=parse_timestamp("2024-05-01")
        )
    )
    assert first[:6] == (1, "shorten_onboarding", "channel", "Social", 1000, 0.3)
    assert 500 < first[-1] < 600
    assert second[3] == "Tiny" and second[-1] < 1


def test_priorities_include_every_segment_with_positive_gain(spark):
    """Channel n onboards n of its 60 users, and exactly those users are retained."""
    channel_users = [
        (60 * channel + index, channel, index)
        for channel in range(60)
        for index in range(60)
    ]
    users = make_users_df(
        spark, *[(user_id, "2024-01-01", f"{n:02}") for user_id, n, _ in channel_users]
    )
    steps = [("2024-01-01", "onboarding_completed"), ("2024-04-15",)]
    event_rows = [
        (user_id, *step)
        for user_id, n, index in channel_users
        if index < n
        for step in steps
    ]
    ranked_df = priorities.retention_action_priorities(
        users, make_events_df(spark, *event_rows), as_of=parse_timestamp("2024-05-01")
    )
    assert rows(ranked_df, "priority", "segment") == [
        (n + 1, f"{n:02}") for n in range(59)
    ]


def test_priorities_are_ranked_by_descending_gain(spark, messy_dir):
    ranked = rows(queries.retention_action_priorities(spark, messy_dir))
    assert ranked and [row[0] for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row[-1] for row in ranked] == sorted(
        (row[-1] for row in ranked), reverse=True
    )
