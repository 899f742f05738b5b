"""Tests that approximate queries stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from math import isqrt, sqrt

import pytest

from staylens.operators import estimates
from staylens.queries import estimates as queries
from staylens.queries import sql
from staylens.sources import tables
from tests import messy_data
from tests.support import assert_same_rows, connect_duckdb, rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a dataset with far more users than sketch buckets to force approximation."""
    days = [messy_data.START_TIME + timedelta(12 * step) for step in range(7)]
    user_ids = [
        n * 7 % 200_003 if n % 20 else isqrt(n // 20 % 900) for n in range(450_000)
    ]
    rows_by_table = {
        "app_users": [
            (user_id, None, None, "Social", "Free") for user_id in range(200_003)
        ],
        "app_events": [
            (user_id, days[n % 7], "feature_used") for n, user_id in enumerate(user_ids)
        ],
    }
    return messy_data.write_tables(tmp_path_factory.mktemp("crowded"), rows_by_table)


@pytest.fixture(params=["messy_dir", "sample_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_active_users_by_period(data_dir: str, period_col: str) -> dict:
    cursor = connect_duckdb(data_dir).execute(
        f"SELECT {period_col}, list(user_id) FROM engaged GROUP BY ALL"
    )
    return {period: set(user_ids) for period, user_ids in cursor.fetchall()}


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_rolling_active_users(spark, data_dir):
    users_by_day = get_active_users_by_period(data_dir, "activity_date")
    actual = rows(queries.approx_rolling_active_users(spark, data_dir))
    calendar = [
        min(users_by_day) + timedelta(n)
        for n in range((max(users_by_day) - min(users_by_day)).days + 1)
    ]
    assert [row[:2] for row in actual] == [
        (end, n) for end in calendar for n in (1, 7, 30, 90)
    ]
    for end, window_days, estimate in actual:
        active_users = set().union(
            *[users_by_day.get(end - timedelta(lag), ()) for lag in range(window_days)]
        )
        assert is_close(estimate, len(active_users))


def test_approx_segment_rollup(spark, data_dir):
    exact = connect_duckdb(data_dir).execute("""
        SELECT grain, date_trunc(grain, activity_date)::DATE, channel, count(DISTINCT user_id),
               count(*)
        FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM engaged)
        JOIN app_users USING (user_id)
        GROUP BY ALL
    """)
    expected = {row[:3]: row[3:] for row in exact.fetchall()}
    actual = rows(queries.approx_segment_rollup(spark, data_dir))
    assert_same_rows([row[:3] for row in actual], expected)
    for *key, estimate, event_count in actual:
        exact_user_count, exact_event_count = expected[tuple(key)]
        assert is_close(estimate, exact_user_count) and event_count == exact_event_count


def test_approx_month_overlap(spark, data_dir):
    users_by_month = get_active_users_by_period(data_dir, "activity_month")
    actual = rows(queries.approx_month_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(sorted(users_by_month), 2))
    for base_month, later_month, base_users, overlap in actual:
        assert (
            is_close(base_users, len(users_by_month[base_month]))
            and 0 <= overlap <= base_users
        )
        error = abs(
            overlap - len(users_by_month[base_month] & users_by_month[later_month])
        )
        assert error <= max(
            0.03 * len(users_by_month[base_month] | users_by_month[later_month]), 2
        )


def test_approx_return_gap_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).execute("""
        SELECT plan, list_sort(list(micros // 1000000))
        FROM (
            SELECT user_id, epoch_us(event_time)
                   - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time)
                   AS micros
            FROM engaged
        )
        JOIN app_users USING (user_id)
        WHERE micros > 1800e6
        GROUP BY plan
    """)
    gaps = dict(exact.fetchall())
    actual = rows(queries.approx_return_gap_quantiles(spark, data_dir))
    expected = [(plan, p, len(gaps[plan])) for plan in gaps for p in (50, 75, 90, 99)]
    assert_same_rows([row[:3] for row in actual], expected)
    for plan, percentile, count, seconds in actual:
        lower_rank = bisect_left(gaps[plan], seconds)
        upper_rank = bisect_right(gaps[plan], seconds)
        assert lower_rank < upper_rank
        assert 100 * lower_rank / count <= percentile + 0.5
        assert 100 * upper_rank / count >= percentile - 0.5


def test_approx_heavy_users(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        "SELECT activity_month, user_id, count(*) FROM engaged GROUP BY ALL"
    )
    counts, totals = {}, defaultdict(int)
    for month, user_id, count in exact.fetchall():
        counts[month, user_id] = count
        totals[month] += count
    actual = rows(queries.approx_heavy_users(spark, data_dir))
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.002 * totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}
    for month, user_id, estimate, month_total in actual:
        assert month_total == totals[month]
        assert (
            abs(estimate - counts[month, user_id])
            <= 0.001 * month_total
            <= counts[month, user_id]
        )


@pytest.mark.parametrize("data", ["messy_dir", "large_dir"])
def test_sampled_retention_curve(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = sorted(
        connect_duckdb(data_dir).execute(sql.statement("retention_curve")).fetchall()
    )
    actual = rows(queries.sampled_retention_curve(spark, data_dir))
    assert [row[0] for row in actual] == [row[0] for row in exact]
    for (_, sample_size, estimate), (_, eligible, active, *_) in zip(actual, exact):
        rate = active / eligible
        assert abs(sample_size - eligible / 10) <= 1.5 * sqrt(eligible) + 3
        if sample_size == 0:
            assert estimate is None
        else:
            assert (
                abs(estimate - rate)
                <= 5 * sqrt(rate * (1 - rate) / sample_size) + 3 / sample_size
            )


def test_sampling_is_deterministic_and_full_sample_is_exact(spark, sample_dir):
    users, events = tables.read_users_and_events(spark, sample_dir)
    repartitioned_df = estimates.sampled_retention_curve(
        users.repartition(3), events.repartition(5)
    )
    assert rows(repartitioned_df) == rows(
        estimates.sampled_retention_curve(users, events)
    )
    exact = (
        connect_duckdb(sample_dir).execute(sql.statement("retention_curve")).fetchall()
    )
    assert_same_rows(
        estimates.sampled_retention_curve(users, events, fraction=1.0).collect(),
        [
            (offset, eligible, active / eligible)
            for offset, eligible, active, *_ in exact
        ],
    )
