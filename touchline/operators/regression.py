"""Maximum-likelihood estimation of logistic and Poisson models with a small number of terms.

Each Newton step is one Spark aggregation that returns the gradient and the Hessian. Unlike MLlib's
estimators, this distinguishes a true maximum from unidentifiable or diverging coefficients.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.fixed_point import NotConverged
from touchline.runtime import materialize

_STEP_TOLERANCE = 1e-7
_MAX_CONDITION = 1e12
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Family:
    """SQL for a cell's log-likelihood and its derivatives with respect to the linear predictor ``eta``.

    A cell aggregates ``trials`` observations with identical features, whose outcomes sum to ``total``.
    ``gains_forever`` is true if its likelihood increases monotonically as ``eta`` shifts in direction ``move``.
    """

    log_likelihood: str
    slope: str
    curvature: str
    gains_forever: str


# Compute both probabilities directly: 1 - p would round to 0 and cause false convergence.
LOGISTIC = Family(
    log_likelihood="total * least(eta, 0) - (trials - total) * greatest(eta, 0) - trials * log1p(exp(-abs(eta)))",
    slope="total / (1 + exp(eta)) - (trials - total) / (1 + exp(-eta))",
    curvature="trials / (1 + exp(eta)) / (1 + exp(-eta))",
    gains_forever="total = IF(move > 0, trials, 0)",
)

POISSON = Family(
    log_likelihood="total * eta - trials * exp(eta)",
    slope="total - trials * exp(eta)",
    curvature="trials * exp(eta)",
    gains_forever="move < 0 AND total = 0",
)


@dataclass(frozen=True)
class Fit:
    """A fitted model. ``coefficients`` is ``None`` if there is no unique finite optimum."""

    terms: Mapping[str, str]
    coefficients: Mapping[str, float] | None
    observations: int

    def linear_predictor(self, decimals: int = 6) -> Column:
        """Return the linear predictor. Coefficients are rounded so that summation order does not affect reruns."""
        if self.coefficients is None:
            raise ValueError(
                f"The data determine no coefficients for {', '.join(self.terms)}"
            )
        return sum(
            round(self.coefficients[name], decimals) * F.expr(term)
            for name, term in self.terms.items()
        )


def fit_glm(
    df: DataFrame,
    family: Family,
    outcome: Column,
    terms: Mapping[str, str],
    penalty: float = 0.0,
    max_steps: int = 200,
) -> Fit:
    """Regress ``outcome`` on ``terms``, a mapping of names to SQL expressions that must include an intercept.

    Rows with identical features are pre-aggregated into cells, so iterations never rescan the input. A
    positive ridge ``penalty`` guarantees that an optimum exists. There is none if the likelihood is
    flat in some direction or increases indefinitely along a step (separation). Raises ``NotConverged``
    if the fit is still inconclusive after ``max_steps`` iterations.
    """
    features = [
        F.expr(f"double({term})").alias(f"x{index}")
        for index, term in enumerate(terms.values())
    ]
    aggregates = F.count("*").alias("trials"), F.sum(outcome).alias("total")
    cells = materialize(df.groupBy(*features).agg(*aggregates), "cells")

    coefficients = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_log_likelihood = -np.inf
    for _ in range(max_steps):
        candidate = coefficients + step
        observations, log_likelihood, gradient, hessian, has_separation = (
            _evaluate_likelihood(cells, family, candidate, step, penalty)
        )
        if not log_likelihood >= best_log_likelihood - 1e-10 * abs(best_log_likelihood):
            # Backtrack: the step overshot or the log-likelihood is NaN.
            step = step / 4
            continue
        if has_separation or not _is_well_conditioned(hessian):
            return Fit(terms, None, observations)
        coefficients = candidate
        best_log_likelihood = log_likelihood
        step = np.linalg.solve(hessian, gradient)
        if np.all(
            np.abs(step) <= _STEP_TOLERANCE * np.maximum(np.abs(coefficients), 1e-3)
        ):
            return Fit(
                terms, dict(zip(terms, (coefficients + step).tolist())), observations
            )
    raise NotConverged(
        f"The coefficients still move by {np.abs(step).max():.3g} after {max_steps} steps"
    )


def _evaluate_likelihood(
    cells: DataFrame,
    family: Family,
    coefficients: np.ndarray,
    step: np.ndarray,
    penalty: float,
) -> tuple[int, float, np.ndarray, np.ndarray, bool]:
    """Return the observation count, log-likelihood, gradient, negated Hessian and a separation flag.

    The flag is true if ``step`` only affects cells whose likelihood increases indefinitely along it.
    """
    num_terms = len(coefficients)
    eta, eta_delta = (
        " + ".join(f"{value!r}D * x{index}" for index, value in enumerate(v.tolist()))
        for v in (coefficients, step)
    )
    max_deltas = [
        f"max(abs(move)) FILTER (WHERE {negation} ({family.gains_forever}))"
        for negation in ("", "NOT")
    ]
    gradient = [f"sum(slope * x{i})" for i in range(num_terms)]
    hessian = [
        f"sum(curvature * x{min(i, j)} * x{max(i, j)})"
        for i in range(num_terms)
        for j in range(num_terms)
    ]
    aggregated = (
        cells.selectExpr("*", f"{eta} AS eta", f"{eta_delta} AS move")
        .selectExpr("*", f"{family.slope} AS slope", f"{family.curvature} AS curvature")
        .selectExpr(
            "sum(trials)",
            *max_deltas,
            f"array(sum({family.log_likelihood}), {', '.join(gradient + hessian)})",
        )
    )
    [(observations, separated_delta, unseparated_delta, totals)] = aggregated.collect()
    totals = np.array([total or 0.0 for total in totals])
    return (
        observations or 0,
        totals[0] - penalty * (coefficients @ coefficients) / 2,
        totals[1 : num_terms + 1] - penalty * coefficients,
        totals[num_terms + 1 :].reshape(num_terms, num_terms)
        + penalty * np.eye(num_terms),
        not penalty
        and (unseparated_delta or 0) < _ROUNDING_TOLERANCE * (separated_delta or 0),
    )


def _is_well_conditioned(hessian: np.ndarray) -> bool:
    """Return False if the Hessian is near-singular after normalizing for feature scale."""
    scale = np.sqrt(np.diag(hessian))
    return (
        bool(np.all(scale > 0))
        and np.linalg.cond(hessian / np.outer(scale, scale)) < _MAX_CONDITION
    )
