"""Fit the retention score's decay curve and lifts to observed activity."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.event_types import as_flag
from staylens.operators.cohorts import OFFSET_COLUMN
from staylens.operators.engagement import AsOf
from staylens.operators.panel import (
    CHANNEL_LIFTS,
    PLAN_LIFTS,
    ScoreModel,
    build_detailed_panel,
)
from staylens.vocabulary import DEFAULT_VOCABULARY, Vocabulary

DECAY_RANGE = (0.01, 3.0)


def _fit_least_squares(counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the decay rate and coefficients (amplitude, then lifts) that minimize squared error.

    For a fixed decay rate the problem is linear least squares, so only the decay rate needs a grid
    search. The grid is iteratively refined around its best point.
    """
    offset = counts[:, 0]
    row_counts = counts[:, 1]
    active_counts = counts[:, 2]
    indicators = counts[:, 3:]
    weights = np.sqrt(row_counts)

    def fit_coefficients(decay: float) -> tuple[float, np.ndarray]:
        design_matrix = (
            np.column_stack([np.exp(-decay * offset), indicators]) * weights[:, None]
        )
        coefficients = np.linalg.lstsq(design_matrix, active_counts / weights)[
            0
        ] * design_matrix.any(axis=0)
        return (
            np.square(design_matrix @ coefficients - active_counts / weights).sum(),
            coefficients,
        )

    grid = np.geomspace(*DECAY_RANGE, 64)
    for _ in range(6):
        best_index = int(np.argmin([fit_coefficients(decay)[0] for decay in grid]))
        best_decay = float(grid[best_index])
        grid = np.linspace(
            grid[max(best_index - 1, 0)], grid[min(best_index + 1, len(grid) - 1)], 9
        )
    return best_decay, fit_coefficients(best_decay)[1]


def fit_score_model(
    users: DataFrame,
    events: DataFrame,
    plans: Sequence[str] = tuple(PLAN_LIFTS),
    channels: Sequence[str] = tuple(CHANNEL_LIFTS),
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> ScoreModel:
    """Fit the unclipped score formula to the full panel by least squares.

    Spark aggregates the panel to counts per tenure month and combination of indicators. These
    counts are sufficient statistics for the fit, and their size does not grow with the user count.
    """
    indicators = [
        F.col("has_key_action"),
        *[as_flag(F.col("plan") == name) for name in plans],
        *[as_flag(F.col("channel") == name) for name in channels],
    ]
    indicator_names = [f"indicator_{i}" for i in range(len(indicators))]
    counts_df = (
        build_detailed_panel(users, events, ("plan", "channel"), as_of, vocabulary)
        .withColumns(dict(zip(indicator_names, indicators)))
        .groupBy(OFFSET_COLUMN, *indicator_names)
        .agg(F.count("*").alias("rows"), F.sum("is_active").alias("active"))
        .select(OFFSET_COLUMN, "rows", "active", *indicator_names)
    )
    counts = np.array(sorted(counts_df.collect()), dtype=float).reshape(
        -1, len(counts_df.columns)
    )
    decay, coefficients = _fit_least_squares(counts)
    amplitude, key_action_lift, *lifts = (coefficients + 0.0).tolist()
    return ScoreModel(
        amplitude=amplitude,
        decay=decay,
        key_action_lift=key_action_lift,
        plan_lifts=dict(zip(plans, lifts)),
        channel_lifts=dict(zip(channels, lifts[len(plans) :])),
    )


def retention_decay_fit(
    users: DataFrame,
    events: DataFrame,
    as_of: AsOf = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Fit the score model and return its estimates as one row per term."""
    model = fit_score_model(users, events, as_of=as_of, vocabulary=vocabulary)
    terms = {
        "amplitude": model.amplitude,
        "decay": model.decay,
        "key_action": model.key_action_lift,
        **{f"plan:{name}": lift for name, lift in model.plan_lifts.items()},
        **{f"channel:{name}": lift for name, lift in model.channel_lifts.items()},
    }
    term_map = F.map_from_arrays(F.lit(list(terms)), F.lit(list(terms.values())))
    return users.sparkSession.tvf.explode(term_map).toDF("term", "estimate")
