"""Tests comparing models that have exact solutions with brute-force Python implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise, product

import numpy as np
import pytest

from staylens.models import absorption, clusters, decay, markov, raking
from staylens.operators.panel import CHANNEL_LIFTS, PLAN_LIFTS
from staylens.queries import models as queries
from staylens.queries import sql
from staylens.sources import tables
from staylens.vocabulary import DEFAULT_VOCABULARY
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    connect_duckdb,
    make_events_df,
    rows,
    make_users_df,
)


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def to_month_index(dt) -> int:
    return dt.year * 12 + dt.month


class InMemoryDataset:
    """Users and events from a data directory, loaded as Python tuples."""

    def __init__(self, data_dir: str):
        connection = connect_duckdb(data_dir)
        self.users = connection.execute(
            "FROM app_users WHERE signup_date IS NOT NULL"
        ).fetchall()
        self.events = connection.execute(
            "FROM app_events WHERE event_time IS NOT NULL"
        ).fetchall()
        self.last_month = max(to_month_index(row[1]) for row in self.events)

    def months_with(self, *event_types: str) -> set:
        return {
            (user_id, to_month_index(ts))
            for user_id, ts, event_type, *_ in self.events
            if event_type in event_types
        }


def test_lifecycle_projection(spark, data_dir):
    dataset = InMemoryDataset(data_dir)
    active = dataset.months_with(*DEFAULT_VOCABULARY.engagement)
    churned = dataset.months_with("churned")
    transitions = defaultdict(lambda: np.zeros((3, 3)))
    state_counts = defaultdict(lambda: np.zeros(3))
    for user_id, signup_date, _, _, plan, _ in dataset.users:
        states = []
        for month in range(to_month_index(signup_date), dataset.last_month):
            is_churned = (user_id, month) in churned or states[-1:] == [2]
            states.append(0 if (user_id, month) in active else 2 if is_churned else 1)
        for transition in pairwise(states):
            transitions[plan][transition] += 1
        if states:
            state_counts[plan][states[-1]] += 1
    expected = []
    for plan, counts in state_counts.items():
        transition_counts = transitions[plan] + np.diag(
            transitions[plan].sum(axis=1) == 0
        )
        for horizon in range(1, 13):
            counts = counts @ (
                transition_counts / transition_counts.sum(axis=1, keepdims=True)
            )
            expected += [
                (plan, horizon, *pair)
                for pair in zip(("active", "idle", "churned"), counts)
            ]
    assert_same_rows(queries.lifecycle_projection(spark, data_dir).collect(), expected)


def brute_force_odds(events: list[tuple]) -> list[tuple]:
    activation_times, journeys = {}, defaultdict(set)
    for user_id, ts, event_type, *_ in events:
        if event_type == "first_key_action":
            activation_times[user_id] = min(ts, activation_times.get(user_id, ts))
    for user_id, ts, event_type, feature, _ in events:
        is_eligible = event_type in DEFAULT_VOCABULARY.engagement and None not in (
            user_id,
            feature,
        )
        if is_eligible and (
            user_id not in activation_times or ts < activation_times[user_id]
        ):
            journeys[user_id].add((ts, feature))
    transitions = defaultdict(Counter)
    for user_id, steps in journeys.items():
        for src, dst in pairwise(
            [feature for _, feature in sorted(steps)] + [user_id in activation_times]
        ):
            transitions[src][dst] += 1
    state_index = {feature: i for i, feature in enumerate(transitions)}
    coefficients = np.diag(
        [float(outgoing.total()) for outgoing in transitions.values()]
    )
    for src, outgoing in transitions.items():
        for dst in outgoing.keys() & state_index.keys():
            coefficients[state_index[src], state_index[dst]] -= outgoing[dst]
    probabilities = np.linalg.solve(
        coefficients, [outgoing[True] for outgoing in transitions.values()]
    )
    return [
        (feature, outgoing.total(), probabilities[state_index[feature]])
        for feature, outgoing in transitions.items()
    ]


def test_journey_activation_odds(spark, data_dir):
    actual = queries.journey_activation_odds(spark, data_dir).collect()
    assert_same_rows(actual, brute_force_odds(InMemoryDataset(data_dir).events))


def assert_exact_odds(spark, journeys: list) -> None:
    """Assert that activation probabilities match the brute-force solution.

    Each journey is a sequence of features, with "!" marking the key action.
    """
    event_rows = [
        (
            user_id,
            str(parse_timestamp("2024-06-01") + timedelta(minutes=n)),
            event_type,
            step,
        )
        for user_id, steps in enumerate(journeys)
        for n, step in enumerate(steps)
        for event_type in ["first_key_action" if step == "!" else "feature_used"]
    ]
    actual = markov.journey_activation_odds(
        make_events_df(spark, *event_rows)
    ).collect()
    assert_same_rows(actual, brute_force_odds([(*row, None) for row in event_rows]))


def test_journey_activation_odds_with_long_cycle_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(absorption, "BLOCK_STATES", 2)
    assert_exact_odds(spark, ["aab!", "ab", "cab!", "ca", "d", "e!", "abc" * 400])


def test_journey_activation_odds_with_many_features_and_long_cycle(spark):
    rare_journeys = [
        [f"feature {n}", "home", *["!"] * (n % 3 == 0)] for n in range(1300)
    ]
    assert_exact_odds(
        spark, [*rare_journeys, ["ping", "pong"] * 500 + ["feature 999", "!"]]
    )


def brute_force_raking(data_dir: str, sweeps: int) -> list[tuple]:
    dataset = InMemoryDataset(data_dir)
    active = dataset.months_with(*DEFAULT_VOCABULARY.engagement)
    eligible = [
        user
        for user in dataset.users
        if to_month_index(user[1]) + 1 < dataset.last_month
    ]
    marginals = {
        column: Counter(user[column] for user in eligible) for column in (3, 4, 5)
    }
    expected = []
    for cohort in {user[1].replace(day=1) for user in eligible}:
        weights = {user: 1.0 for user in eligible if user[1].replace(day=1) == cohort}
        for column in (3, 4, 5) * sweeps:
            sums = Counter()
            for user, weight in weights.items():
                sums[user[column]] += weight
            for user in weights:
                weights[user] *= (
                    marginals[column][user[column]] / len(eligible) / sums[user[column]]
                )
        retained_weights = [
            w
            for user, w in weights.items()
            if (user[0], to_month_index(cohort) + 1) in active
        ]
        cohort_size = len(weights)
        expected.append(
            (
                cohort,
                cohort_size,
                len(retained_weights) / cohort_size,
                sum(retained_weights) / sum(weights.values()),
            )
        )
    return expected


def test_mix_adjusted_retention(spark, data_dir):
    actual = queries.mix_adjusted_retention(spark, data_dir).collect()
    assert_same_rows(actual, brute_force_raking(data_dir, sweeps=20))


def test_raking_handles_cohorts_too_large_for_one_task(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(raking, "TASK_CELLS", 1)
    actual_df = raking.mix_adjusted_retention(
        *tables.read_users_and_events(spark, messy_dir), sweeps=2
    )
    assert_same_rows(actual_df.collect(), brute_force_raking(messy_dir, sweeps=2))


def test_decay_fit_is_no_worse_than_grid_search_on_full_panel(spark, data_dir):
    panel = connect_duckdb(data_dir).sql(f"""
        FROM ({sql.statement("user_month_panel")})
        JOIN ({sql.statement("user_stages")}) USING (user_id)
    """).df()
    lifts = {
        "key_action": panel.first_key_action,
        **{f"plan:{name}": panel.plan == name for name in PLAN_LIFTS},
        **{f"channel:{name}": panel.channel == name for name in CHANNEL_LIFTS},
    }
    observed = panel.is_active.to_numpy(float)

    def compute_sse(rate: float, coefficients=None) -> float:
        curve = np.exp(-rate * panel.months_since_signup)
        design = np.column_stack([curve, *lifts.values()]).astype(float)
        coefficients = (
            np.linalg.lstsq(design, observed)[0]
            if coefficients is None
            else coefficients
        )
        return np.square(design @ coefficients - observed).sum()

    fit = dict(rows(queries.retention_decay_fit(spark, data_dir)))
    assert fit.keys() == {"amplitude", "decay", *lifts} and 0.01 <= fit["decay"] <= 3
    fit_sse = compute_sse(fit["decay"], [fit[term] for term in ("amplitude", *lifts)])
    assert fit_sse <= min(map(compute_sse, np.geomspace(0.01, 3, 150))) * (1 + 1e-9)


def test_lift_is_zero_without_matching_users(spark):
    users = make_users_df(
        spark, (1, "2024-01-01", "Email", "Pro"), (2, "2024-01-01", None, None)
    )
    events = make_events_df(
        spark, (1, "2024-01-02"), (2, "2024-01-02"), (1, "2024-04-02")
    )
    model = decay.fit_score_model(users, events)
    assert (
        model.key_action_lift
        == model.plan_lifts["Free"]
        == model.channel_lifts["Social"]
        == 0
    )
    assert model.plan_lifts["Pro"] > 0


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def assign_nearest_centroid(points: np.ndarray, centroids) -> np.ndarray:
    return np.square(points[:, None] - np.array(centroids)).sum(axis=2).argmin(axis=1)


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> list:
    return [points[labels == n].mean(axis=0) for n in sorted(set(labels))]


def test_clusters_converge_with_low_inertia_regardless_of_partitioning(spark, data_dir):
    actual = rows(queries.usage_clusters(spark, data_dir))
    share_exprs = ", ".join(
        f"avg((event_type = '{name}')::INT)" for name in DEFAULT_VOCABULARY.engagement
    )
    exact = connect_duckdb(data_dir).execute(
        f"SELECT user_id, {share_exprs} FROM engaged GROUP BY ALL"
    )
    assert_same_rows([row[:5] for row in actual], exact.fetchall())

    points = np.array([row[1:5] for row in actual])
    labels = np.array([row[5] for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    assert (
        assign_nearest_centroid(points, compute_centroids(points, labels)) == labels
    ).mean() >= 0.98
    rng = np.random.default_rng(5)
    for _ in range(30):
        baseline_labels = assign_nearest_centroid(points, rng.choice(points, 4))
        for _ in range(20):
            baseline_labels = assign_nearest_centroid(
                points, compute_centroids(points, baseline_labels)
            )
        assert compute_inertia(points, labels) <= 1.05 * compute_inertia(
            points, baseline_labels
        )
    assert (
        rows(clusters.usage_clusters(tables.events(spark, data_dir).repartition(5)))
        == actual
    )


@pytest.mark.parametrize(
    "mixes", [["0", "0"], ["0", "1", "01"], ["0", "00", "1", "01", "001", "23", "3"]]
)
def test_clustering_is_optimal_for_small_inputs(spark, mixes):
    event_rows = [
        (user_id, "2024-06-01", DEFAULT_VOCABULARY.engagement[int(type_index)])
        for user_id, mix in enumerate(mixes)
        for type_index in mix
    ]
    actual = rows(clusters.usage_clusters(make_events_df(spark, *event_rows)))
    points = np.array([row[1:5] for row in actual])
    labels = np.array([row[5] for row in actual])
    assert set(labels) == set(range(min(4, len(np.unique(points, axis=0)))))
    assignments = product([0], *[range(4)] * (len(mixes) - 1))
    assert compute_inertia(points, labels) == pytest.approx(
        min(compute_inertia(points, np.array(a)) for a in assignments)
    )


def test_no_cluster_is_empty_when_points_are_close_together(spark):
    event_rows = [
        (user_id, "2024-06-01", "session_start")
        for user_id in range(5)
        for _ in range(20 + user_id)
    ]
    events = make_events_df(
        spark, *event_rows, *[(user_id, "2024-06-01") for user_id in range(5)]
    )
    assert {row.cluster_id for row in clusters.usage_clusters(events).collect()} == {
        0,
        1,
        2,
        3,
    }
