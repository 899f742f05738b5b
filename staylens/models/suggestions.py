"""Recommend unused features based on the usage of similar users.

Users are similar if they share a signature: their most-used feature relative to its overall
popularity. Counting features per signature needs only one row per user and feature, whereas
co-occurrence counts would need every pair of features.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import ascending_sequence
from staylens.functions.event_types import as_flag
from staylens.functions.rates import zero_if_null
from staylens.operators.engagement import (
    AsOf,
    filter_engagement_events,
    last_day,
    filter_as_of,
)
from staylens.operators.shaping import union_by_name
from staylens.sources.lookup import Lookup
from staylens.sources.scratch import materialize
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Prior strength, in users, for shrinking a signature's feature scores toward overall popularity.
_PRIOR_USERS = 20


def _build_user_profiles(
    history: DataFrame, popularity: Lookup, num_suggestions: int
) -> DataFrame:
    """Compute each user's signature and the ranking `depth` needed to find enough unused features."""
    sort_key = F.struct(-F.col("uses") / F.col("popularity"), "feature")
    history_with_popularity = popularity.join_to(history, ["feature"])
    return history_with_popularity.groupBy("user_id").agg(
        F.min_by("feature", sort_key).alias("signature"),
        (F.count("*") + num_suggestions).cast("int").alias("depth"),
    )


def _rank_features(
    history: DataFrame, profiles: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank the features used within each signature, plus popular fallbacks; `place` 1 is best."""
    peer_counts = (
        history.join(profiles, "user_id").groupBy("signature", "feature").count()
    )
    user_count, max_depth = profiles.agg(
        F.count("*"), zero_if_null(F.max("depth"))
    ).first()
    sort_keys = [F.desc("popularity"), "feature"]
    top_features = popularity.orderBy(*sort_keys).limit(max_depth)
    fallbacks = (
        profiles.groupBy("signature")
        .agg(F.max("depth").alias("depth"))
        .withColumn("place", F.explode(ascending_sequence(1, F.col("depth"))))
        .join(
            top_features.withColumn(
                "place", F.row_number().over(Window.orderBy(*sort_keys))
            ),
            "place",
        )
        .select("signature", "feature")
    )
    base_rate = F.col("popularity") / max(user_count, 1)
    rank_window = Window.partitionBy("signature").orderBy(F.desc("score"), "feature")
    return (
        union_by_name(peer_counts, fallbacks)
        .groupBy("signature", "feature")
        .agg(zero_if_null(F.max("count")).alias("peers"))
        .join(popularity, "feature")
        .withColumn("score", F.col("peers") + _PRIOR_USERS * base_rate)
        .select("signature", F.row_number().over(rank_window).alias("place"), "feature")
    )


def next_best_feature(
    events: DataFrame,
    suggestions: int = 3,
    holdout_days: int = 90,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Recommend the top unused features for each user, holding out the last `holdout_days` days.

    `adopted` flags whether the user started using the feature during the holdout period. Use a
    holdout of 0 for live recommendations.
    """
    cutoff = F.date_sub(last_day(events, as_of), holdout_days)
    usage = materialize(
        filter_engagement_events(filter_as_of(events, as_of), vocabulary)
        .filter(F.col("feature").isNotNull())
        .withColumn("is_history", F.col("activity_date") <= cutoff)
        .groupBy("user_id", "feature")
        .agg(F.count_if("is_history").alias("uses"))
    )
    history = usage.filter(F.col("uses") > 0)
    popularity = Lookup(
        history.groupBy("feature").agg(F.count("*").alias("popularity"))
    )
    profiles = materialize(_build_user_profiles(history, popularity, suggestions))
    rankings = Lookup(_rank_features(history, profiles, popularity.rows))

    candidate_ranks = profiles.withColumn(
        "place", F.explode(ascending_sequence(1, F.col("depth")))
    )
    rank_window = Window.partitionBy("user_id").orderBy("place")
    return (
        rankings.join_to(candidate_ranks, ["signature", "place"], "inner")
        .join(usage, ["user_id", "feature"], "left")
        .filter(zero_if_null("uses") == 0)
        .withColumn("suggestion_rank", F.row_number().over(rank_window))
        .filter(F.col("suggestion_rank") <= suggestions)
        .withColumn("adopted", as_flag(F.col("uses").isNotNull()))
        .select("user_id", "suggestion_rank", "feature", "adopted")
    )
