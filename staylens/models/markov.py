"""Markov chain models of monthly lifecycle states and of feature transitions in user journeys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import ascending_sequence
from staylens.models.absorption import solve_absorption_probabilities
from staylens.operators.cohorts import OFFSET_COLUMN
from staylens.operators.engagement import AsOf
from staylens.operators.journeys import count_feature_transitions
from staylens.operators.panel import build_detailed_panel
from staylens.operators.shaping import with_row_index
from staylens.sources.scratch import materialize
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

STATES = ("active", "idle", "churned")


def lifecycle_projection(
    users: DataFrame,
    events: DataFrame,
    months: int = 12,
    by: str = "plan",
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Project each segment's active, idle and churned user counts for the coming months.

    Applies the segment's observed transition matrix, starting from the last complete month.
    Assumes no new signups, and that churned users stay churned until they engage again. A state
    with no observed outgoing transitions is treated as absorbing.
    """
    state_ids = range(len(STATES))
    active, idle, churned = state_ids
    user_window = Window.partitionBy("user_id").orderBy(OFFSET_COLUMN)
    observed_state = F.when(F.col("is_active") == 1, active).when(
        F.col("has_churn_event") == 1, churned
    )
    is_still_churned = (
        F.last(observed_state, ignorenulls=True).over(user_window) == churned
    )
    state = F.col("state")
    previous_state = F.col("before")

    def transition_probability(source: int, target: int) -> Column:
        source_count = F.count_if(previous_state == source)
        probability = F.try_divide(
            F.count_if((previous_state == source) & (state == target)), source_count
        )
        return F.coalesce(probability, F.lit(float(source == target)))

    chains = (
        build_detailed_panel(users, events, [by], as_of, vocabulary)
        .filter(F.col("months_ago") > 0)
        .withColumn(
            "state",
            F.coalesce(observed_state, F.when(is_still_churned, churned), F.lit(idle)),
        )
        .withColumn("before", F.lag("state").over(user_window))
        .groupBy(by)
        .agg(
            F.array(
                *[
                    F.count_if((F.col("months_ago") == 1) & (state == state_id))
                    for state_id in state_ids
                ]
            )
            .cast("array<double>")
            .alias("start"),
            F.array(
                *[
                    F.array(*[transition_probability(i, j) for j in state_ids])
                    for i in state_ids
                ]
            ).alias("chances"),
        )
    )

    def apply_transitions(counts: Column, _month: Column) -> Column:
        return F.array(
            *[
                sum(counts[i] * F.col("chances")[i][j] for i in state_ids)
                for j in state_ids
            ]
        )

    expected_counts = F.aggregate(
        ascending_sequence(1, F.col("months_ahead")), "start", apply_transitions
    )
    by_state = F.explode(F.map_from_arrays(F.lit(list(STATES)), expected_counts))
    horizons = chains.withColumn(
        "months_ahead", F.explode(ascending_sequence(1, F.lit(months)))
    )
    return horizons.select(
        by, "months_ahead", by_state.alias("state", "expected_users")
    )


def journey_activation_odds(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Compute the probability that a journey at each feature ends in the first key action."""
    transitions = materialize(count_feature_transitions(events, vocabulary))
    # Exclude self-loops, which do not affect absorption probabilities.
    is_departure = ~F.col("feature").eqNullSafe(F.col("next_feature"))
    departures = F.sum(F.when(is_departure, F.col("moves")))
    feature_stats = transitions.groupBy("feature").agg(
        F.sum("moves").alias("visits"),
        departures.alias("departures"),
        (F.sum("successes") / departures).alias("win"),
    )
    # Index by visits so the busiest features, which account for most transitions, share one block.
    states = materialize(
        with_row_index(feature_stats, [F.desc("visits"), "feature"], "state")
    )
    target_states = states.select("feature", "state").toDF("next_feature", "following")
    edges = materialize(
        transitions.filter(is_departure)
        .join(states, "feature")
        .join(target_states, "next_feature")
        .select(
            "state", "following", (F.col("moves") / F.col("departures")).alias("chance")
        )
    )
    probability = F.least(F.greatest("odds", F.lit(0.0)), F.lit(1.0))
    solved = states.join(solve_absorption_probabilities(states, edges), "state")
    return solved.select(
        "feature", "visits", probability.alias("activation_probability")
    )
