"""Bradley-Terry strengths, fitted so that each team's expected points equal its actual points.

The strengths maximise a strictly concave log-likelihood and are found with Newton's method. Each step
solves a linear system over the pairing graph using conjugate gradients. Convergence is determined by
each team's residual, not by the step size.
"""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from touchline.config import ELO_SCALE, ELO_START
from touchline.functions.matches import points
from touchline.operators.conjugate_gradients import solve_laplacian_system
from touchline.operators.joins import lookup
from touchline.operators.regression import LOGISTIC
from touchline.plans.teams.records import as_pairings
from touchline.runtime import materialize

_STEP_TOLERANCE = 0.03

# The error in any log-strength is bounded by the largest ratio of a team's points residual to the curvature of
# its anchor draws. That curvature vanishes for extreme strengths, and rounding error grows with the match count.
_CONVERGENCE_CONDITION = (
    "abs(target) <= 3e-7 * greatest(own, 0.01) + 1e-13 * diagonal * (1 + abs(value))"
)


def fit_bradley_terry(matches: DataFrame, anchor_draws: int = 10) -> DataFrame:
    """Return each team's ``matches``, ``points`` and ``strength_rating`` on the Elo scale.

    The fit is regularised with ``anchor_draws`` virtual draws per team against an average opponent,
    which keeps the strengths of unbeaten and isolated teams finite.
    """
    if anchor_draws <= 0:
        raise ValueError(
            "anchor_draws must be positive, or the strengths are not determined"
        )
    pairings = (
        as_pairings(matches)
        .groupBy("team_a_id", "team_b_id")
        .agg(
            F.count("*").alias("meetings"),
            F.sum(points("a_goals", "b_goals")).alias("a_points"),
        )
        .transform(materialize, "pairings")
        .selectExpr(
            "team_a_id AS one",
            "team_b_id AS other",
            "meetings AS trials",
            "a_points AS total",
        )
    )
    teams = (
        pairings.selectExpr(
            "trials", "stack(2, one, total, other, trials - total) AS (node, points)"
        )
        .groupBy("node")
        .agg(F.sum("trials").alias("matches"), F.sum("points").alias("points"))
        .transform(materialize, "teams")
    )
    solution = _maximise_likelihood(
        pairings, teams.selectExpr("node", "0D AS value"), anchor_draws
    )
    return teams.join(solution, "node").selectExpr(
        "node AS team_id",
        "matches",
        "points",
        f"{ELO_START} + {ELO_SCALE} * value / ln(10) AS strength_rating",
    )


def _maximise_likelihood(
    pairings: DataFrame, initial_strengths: DataFrame, anchor_draws: int
) -> DataFrame:
    """Run Newton's method from the initial log-strengths, halving any step that lowers the likelihood."""
    if initial_strengths.isEmpty():
        return initial_strengths
    state = initial_strengths.withColumn("solution", F.lit(0.0))
    step_size = 1.0
    best_likelihood = -math.inf
    while True:
        candidate = state.selectExpr(
            "node", f"value + {step_size!r}D * solution AS value"
        )
        edges, nodes, metrics = _linearise(pairings, candidate, anchor_draws)
        if metrics["solved"]:
            return nodes.select("node", "value")
        if metrics["likelihood"] < best_likelihood - 1e-10 * abs(best_likelihood):
            step_size /= 2
        else:
            step = solve_laplacian_system(edges, nodes, _STEP_TOLERANCE)
            state = materialize(
                nodes.select("node", "value").join(step.hint("shuffle_hash"), "node"),
                "step",
            )
            step_size = 1.0
            best_likelihood = metrics["likelihood"]


def _linearise(
    pairings: DataFrame, strengths: DataFrame, anchor_draws: int
) -> tuple[DataFrame, DataFrame, dict]:
    """Return the Newton system, whose ``target`` is each team's points residual, and the convergence metrics."""
    terms = (
        f"{LOGISTIC.log_likelihood} AS likelihood",
        f"{LOGISTIC.slope} AS slope",
        f"{LOGISTIC.curvature} AS weight",
    )
    logits = lookup(
        pairings, strengths, "node", "value", "inner", a="one", b="other"
    ).selectExpr("*", "a - b AS eta")
    edges = materialize(logits.selectExpr("one", "other", *terms), "edges")
    endpoints_expr = "stack(2, one, slope, likelihood, other, -slope, 0D) AS (node, slope, likelihood)"
    draws = strengths.selectExpr(
        "*",
        "value AS eta",
        f"{anchor_draws} AS trials",
        f"{anchor_draws / 2}D AS total",
    )
    anchors = draws.selectExpr("node", "value", *terms).selectExpr("*", "weight AS own")

    grouped = (
        edges.selectExpr(endpoints_expr, "weight")
        .unionByName(anchors, allowMissingColumns=True)
        .groupBy("node")
    )
    sum_cols = {
        "value": "value",
        "own": "own",
        "target": "slope",
        "diagonal": "weight",
        "likelihood": "likelihood",
    }
    nodes = grouped.agg(*(F.sum(term).alias(name) for name, term in sum_cols.items()))
    observation = Observation()
    metric_exprs = F.expr("sum(likelihood) AS likelihood"), F.expr(
        f"bool_and({_CONVERGENCE_CONDITION}) AS solved"
    )
    return (
        edges,
        materialize(nodes.observe(observation, *metric_exprs), "nodes"),
        observation.get,
    )
