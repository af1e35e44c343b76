"""Distributed fixed-point solver for ``values = step(values)``, with one unknown per graph node."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from touchline.runtime import ScratchScope, materialize

# Restart Anderson acceleration when the residual reaches this multiple of the best residual so far.
_DIVERGENCE_FACTOR = 4


class NotConverged(RuntimeError):
    """Raised when a solver reaches its iteration limit without converging."""


def solve_fixed_point(
    initial_values: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-8,
    history_size: int = 12,
    max_passes: int = 500,
) -> DataFrame:
    """Iterate until ``step`` changes no value by more than ``tolerance * max(abs(value), 1)``.

    ``initial_values``, the result, and the input and output of ``step`` all have one row per node, with
    columns ``node`` and ``value``. ``step`` should converge under plain fixed-point iteration.

    Each iteration is a Spark job, and plain iteration can need hundreds. Anderson acceleration
    (Anderson, 1965) starts each iteration from the combination of the last ``history_size`` iterates
    that minimizes the residual. The per-node history stays in a materialized table; only the inner
    products of the residuals are collected to the driver.
    """
    if initial_values.isEmpty():
        return initial_values
    state = initial_values.selectExpr(
        "node",
        "value",
        "array_repeat(0D, 0) AS outcomes",
        "array_repeat(0D, 0) AS changes",
    )
    history_columns = [
        F.expr(
            f"slice(concat(array(outcome), outcomes), 1, {history_size}) AS outcomes"
        ),
        F.expr(
            f"slice(concat(array(outcome - value), changes), 1, {history_size}) AS changes"
        ),
    ]
    metric_exprs = [
        F.expr("max(abs(changes[0]) / greatest(abs(outcomes[0]), 1)) AS movement"),
        *(
            F.expr(f"sum(changes[0] * get(changes, {lag})) AS product_{lag}")
            for lag in range(history_size)
        ),
    ]

    gram_matrix = np.zeros((0, 0))
    min_residual = np.inf
    previous_scope = ScratchScope()
    for _ in range(max_passes):
        observation = Observation()
        with ScratchScope() as current_scope:
            updated = step(state.select("node", "value")).selectExpr(
                "node", "value AS outcome"
            )
            updated = updated.hint("shuffle_hash").join(state, "node")
            history = materialize(
                updated.select("node", *history_columns).observe(
                    observation, *metric_exprs
                ),
                "iterate",
            )
        previous_scope.clear()
        previous_scope = current_scope

        metrics = observation.get
        if metrics["movement"] <= tolerance:
            return history.selectExpr("node", "outcomes[0] AS value")

        num_retained = (
            min(len(gram_matrix), history_size - 1)
            if metrics["movement"] < _DIVERGENCE_FACTOR * min_residual
            else 0
        )
        gram_matrix = np.pad(gram_matrix[:num_retained, :num_retained], (1, 0))
        gram_matrix[0] = gram_matrix[:, 0] = [
            metrics[f"product_{lag}"] for lag in range(num_retained + 1)
        ]
        min_residual = (
            min(min_residual, metrics["movement"])
            if num_retained
            else metrics["movement"]
        )
        state = history.withColumn("value", _anderson_mix(gram_matrix))
    raise NotConverged(
        f"Values still move by {min_residual:.3g} after {max_passes} passes"
    )


def _anderson_mix(gram_matrix: np.ndarray) -> Column:
    """Combine past iterates using weights that sum to 1 and minimize the combined residual."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    weights = scale * np.linalg.solve(
        gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(scale)), scale
    )
    weights_sql = ", ".join(
        f"{weight!r}D" for weight in (weights / weights.sum()).tolist()
    )
    offsets_sql = f"transform(array({weights_sql}), (share, age) -> share * (outcomes[age] - outcomes[0]))"
    return F.expr(
        f"outcomes[0] + aggregate({offsets_sql}, 0D, (total, part) -> total + part)"
    )
