"""Compute the probability of absorption into success from each state of a Markov chain of any size.

The probabilities x solve x = win + P x. Fixed-point iteration would need one Spark job per journey
step, and a single account can make journeys arbitrarily long. Instead, this module uses a
minimal-residual Krylov method with a block Jacobi preconditioner: states are partitioned into
blocks, each solved exactly within a task. The iteration count depends on the coupling between
blocks, not on journey length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.rates import zero_if_null
from staylens.sources.scratch import IterationCheckpointer

BLOCK_STATES = 1024
# Residual norm, relative to the solution norm, at which only rounding error remains.
_TOLERANCE = 1e-14
# Switch search direction if an iteration leaves more than this fraction of the squared residual.
_STALL_RATIO = 0.9
# A direction is linearly dependent on earlier ones if less than this fraction of its squared norm
# remains after orthogonalization.
_LINEAR_DEPENDENCE_TOLERANCE = 1e-14


def _apply_block_preconditioner(
    solver_df: DataFrame, transitions: DataFrame, size: int
) -> DataFrame:
    """Solve (I - P) `step` = `seed` for each `state`, ignoring transitions between blocks."""

    def solve_block(states: pa.Table, edges: pa.Table) -> pa.Table:
        local_indices = states["state"].to_numpy() % size
        matrix = np.identity(len(states))
        edge_indices = (
            edges["state"].to_numpy() % size,
            edges["following"].to_numpy() % size,
        )
        matrix[edge_indices] -= edges["chance"].to_numpy()
        steps = np.linalg.solve(
            matrix, states["seed"].to_numpy()[local_indices.argsort()]
        )
        return pa.table({"state": states["state"], "step": steps[local_indices]})

    block_id = F.floor(F.col("state") / size)
    seeds = solver_df.select("state", "seed", block_id.alias("block"))
    block_transitions = transitions.filter(
        block_id == F.floor(F.col("following") / size)
    ).withColumn("block", block_id)
    cogrouped = seeds.groupBy("block").cogroup(block_transitions.groupBy("block"))
    return cogrouped.applyInArrow(solve_block, "state bigint, step double")


def _with_residual_effect(
    solver_df: DataFrame, transitions: DataFrame, steps: DataFrame
) -> DataFrame:
    """Add each state's `step` and its `effect` on the residual, step - P step."""
    successor_steps = transitions.join(
        steps.withColumnRenamed("state", "following"), "following"
    )
    expected_steps = successor_steps.groupBy("state").agg(
        F.sum(F.col("chance") * F.col("step")).alias("onward")
    )
    joined = solver_df.join(steps, "state").join(expected_steps, "state", "left")
    return joined.withColumn("effect", F.col("step") - zero_if_null("onward")).drop(
        "onward"
    )


def _inner_products(df: DataFrame, pairs: list[tuple[Column, Column]]) -> list[float]:
    return list(df.agg(*[zero_if_null(F.sum(a * b)) for a, b in pairs]).first())


def _linear_combination(basis_column: str, coefficients: list[float]) -> Column:
    terms = F.zip_with(
        basis_column, F.lit(coefficients).cast("array<double>"), lambda a, b: a * b
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _add_search_direction(
    solver_df: DataFrame, known: int
) -> tuple[DataFrame, list[float]]:
    """Extend the `known` search directions with `step` and compute the coefficient for each.

    Gram-Schmidt keeps their effects orthonormal. If the new direction is linearly dependent on the
    existing ones, the basis is restarted from `step`.
    """
    basis = [F.col("effects")[i] for i in range(known)]
    step, effect = F.col("step"), F.col("effect")
    initial_norm_sq, *projections = _inner_products(
        solver_df, [(effect, vector) for vector in (effect, *basis)]
    )
    if (
        initial_norm_sq - sum(p**2 for p in projections)
        > _LINEAR_DEPENDENCE_TOLERANCE * initial_norm_sq
    ):
        step, effect = step - _linear_combination(
            "steps", projections
        ), effect - _linear_combination("effects", projections)
    else:
        basis = []
    residual_pairs = [(F.col("residual"), vector) for vector in (*basis, effect)]
    norm_sq, *coefficients, residual_dot = _inner_products(
        solver_df, [(effect, effect), *residual_pairs]
    )
    directions = {
        name: F.array_append(F.slice(name, 1, len(basis)), vector / norm_sq**0.5)
        for name, vector in (("steps", step), ("effects", effect))
    }
    return solver_df.withColumns(directions).drop("step", "effect"), [
        *coefficients,
        residual_dot / norm_sq**0.5,
    ]


def solve_absorption_probabilities(
    states: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Return each `state` with its probability of eventual success in `odds`.

    `states` must be indexed from 0, with related states close together, and holds the probability
    of immediate success in `win`. `transitions` holds the transition probability (`chance`) from
    `state` to `following`.
    """
    empty_bases = dict.fromkeys(("steps", "effects"), F.array().cast("array<double>"))
    solver_df = states.select(
        "state", F.lit(0.0).alias("odds"), F.col("win").alias("residual")
    )
    solver_df = solver_df.withColumns({"seed": solver_df.residual, **empty_bases})
    step_checkpointer = IterationCheckpointer()
    solver_checkpointer = IterationCheckpointer()
    residual = F.col("residual")
    solution = F.col("odds")
    coefficients = []
    (error,), solution_norm_sq = _inner_products(solver_df, [(residual, residual)]), 0.0
    while error > _TOLERANCE**2 * solution_norm_sq:
        steps = step_checkpointer.advance(
            _apply_block_preconditioner(solver_df, transitions, BLOCK_STATES)
        )
        solver_df = solver_checkpointer.advance(
            _with_residual_effect(solver_df, transitions, steps)
        )
        solver_df, coefficients = _add_search_direction(solver_df, len(coefficients))
        solver_df = solver_df.withColumns(
            {
                "odds": solution + _linear_combination("steps", coefficients),
                "residual": residual - _linear_combination("effects", coefficients),
            }
        )
        previous_error = error
        error, solution_norm_sq = _inner_products(
            solver_df, [(residual, residual), (solution, solution)]
        )
        is_stalled = error > _STALL_RATIO * previous_error
        solver_df = solver_df.withColumn(
            "seed", F.element_at("effects", -1) if is_stalled else residual
        )
    return solver_df.select("state", "odds")
