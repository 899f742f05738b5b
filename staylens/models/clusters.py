"""Behavioural segmentation using k-means on each user's distribution of engagement event types.

Restarts improve k-means results but passes over the data are expensive, so all restarts are batched
into the same passes. Each run is initialized, refined and scored on all points. Decimal sums and
hash-based random draws make the result independent of partitioning.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.event_types import is_event_type
from staylens.operators.engagement import filter_engagement_events
from staylens.sources.scratch import materialize
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

SHARE_COLUMNS = ("session_share", "feature_share", "report_share", "project_share")

# A run has converged when at most this fraction of users is reassigned to another cluster.
_REASSIGNMENT_TOLERANCE = 0.005
# Squared distances below this are rounding error from computing the means as decimals.
_DISTANCE_EPSILON = 1e-28

Centroids = list[list[float]]


def _array_literal(value: list, depth: int) -> Column:
    """Encode nested numeric lists as one literal so that every pass reuses the generated code."""
    return F.from_json(
        F.lit(json.dumps(value)), "array<" * depth + "double" + ">" * depth
    )


def _nearest_centroid(centroids: Column, features: Sequence[str]) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and its `cluster`."""

    def score_centroid(centroid: Column, cluster: Column) -> Column:
        diffs = [F.col(feature) - centroid[i] for i, feature in enumerate(features)]
        return F.struct(
            sum(diff * diff for diff in diffs).alias("distance"),
            cluster.alias("cluster"),
        )

    return F.array_min(F.transform(centroids, score_centroid))


def _assign_clusters(
    points: DataFrame, features: Sequence[str], runs: list[Centroids]
) -> DataFrame:
    """Return one row per point and `run`, with the assigned `cluster` and squared `distance`."""
    exploded = points.select(
        "*", F.posexplode(_array_literal(runs, 3)).alias("run", "centres")
    )
    return exploded.select(
        "*", F.inline_outer(F.array(_nearest_centroid(F.col("centres"), features)))
    )


def _exact_weighted_sum(column: str) -> Column:
    return F.sum(
        F.col(column).cast("decimal(16,15)") * F.col("users").cast("decimal(12,0)")
    )


def _sample_next_centroid(
    points: DataFrame,
    features: Sequence[str],
    runs: list[Centroids],
    num_clusters: int,
    seed: int,
) -> list[Centroids]:
    """Add a k-means++ centroid to each incomplete run by weighted sampling with exponential keys."""
    point_hash = F.xxhash64(*features, "run", F.size("centres"), F.lit(seed))
    exp_sample = -F.log((F.pmod(point_hash, F.lit(2**52)) + 0.5) / 2**52)
    distance = F.coalesce("distance", F.lit(1.0))
    candidates = _assign_clusters(points, features, runs).filter(
        distance > _DISTANCE_EPSILON
    )
    best_candidate = F.min(
        F.struct(
            exp_sample / (distance * F.col("users")), F.array(*features).alias("point")
        )
    )
    eligible = candidates.filter(F.size("centres") < num_clusters)
    sampled = dict(eligible.groupBy("run").agg(best_candidate["point"]).collect())
    return [
        [*centroids, sampled[run]] if run in sampled else centroids
        for run, centroids in enumerate(runs)
    ]


def _run_lloyd_iteration(
    points: DataFrame,
    features: Sequence[str],
    runs: list[Centroids],
    previous_runs: list[Centroids],
) -> list[tuple]:
    """Return each run's sum of squared distances, new centroids and fraction of reassigned users."""
    previous_cluster = _nearest_centroid(
        _array_literal(previous_runs, 3)[F.col("run")], features
    )["cluster"]
    reassigned = F.when(F.col("cluster").eqNullSafe(previous_cluster), 0).otherwise(
        F.col("users")
    )
    weighted_sums = [_exact_weighted_sum(name) for name in ("distance", *features)]
    grouped = _assign_clusters(points, features, runs).groupBy("run", "cluster")
    stats_by_run = defaultdict(list)
    for run, _, *totals in sorted(
        grouped.agg(F.sum("users"), F.sum(reassigned), *weighted_sums).collect()
    ):
        stats_by_run[run].append(totals)
    results = []
    for cluster_stats in stats_by_run.values():
        num_users, num_reassigned, cost, *_ = map(sum, zip(*cluster_stats))
        means = [
            [float(total / size) for total in totals]
            for size, _, _, *totals in cluster_stats
        ]
        results.append((cost, means, num_reassigned / num_users))
    return results


def _fit_centroids(
    points: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    num_restarts: int,
    seed: int,
) -> Centroids:
    """Iterate all runs together until the lowest-cost run converges, and return its centroids."""
    runs = previous_runs = [[]] * num_restarts
    for _ in range(num_clusters):
        runs = _sample_next_centroid(points, features, runs, num_clusters, seed)
    if len(runs[0]) < num_clusters:
        return runs[0]
    while True:
        costs, means, reassignment_rates = zip(
            *_run_lloyd_iteration(points, features, runs, previous_runs)
        )
        best_run = costs.index(min(costs))
        if (
            reassignment_rates[best_run] <= _REASSIGNMENT_TOLERANCE
            and len(means[best_run]) == num_clusters
        ):
            return previous_runs[best_run]
        previous_runs = [
            current if len(updated) == num_clusters else []
            for current, updated in zip(runs, means)
        ]
        runs = list(means)
        if [] in previous_runs:
            runs = _sample_next_centroid(points, features, runs, num_clusters, seed)


def usage_clusters(
    events: DataFrame,
    num_clusters: int = 4,
    num_restarts: int = 24,
    seed: int = 1,
    share_columns: Sequence[str] = SHARE_COLUMNS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return each engaged user's `cluster_id` and share of events per type in `share_columns`."""
    share_exprs = [
        (F.count_if(is_event_type(event_type)) / F.count("*")).alias(name)
        for name, event_type in zip(share_columns, vocabulary.engagement, strict=True)
    ]
    user_shares = materialize(
        filter_engagement_events(events, vocabulary)
        .groupBy("user_id")
        .agg(*share_exprs)
    )
    points = materialize(
        user_shares.groupBy(*share_columns).agg(F.count("*").alias("users"))
    )
    centroids = _fit_centroids(points, share_columns, num_clusters, num_restarts, seed)
    return user_shares.withColumn(
        "cluster_id",
        _nearest_centroid(_array_literal(centroids, 2), share_columns)["cluster"],
    )
