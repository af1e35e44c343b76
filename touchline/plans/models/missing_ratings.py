"""Impute missing team ratings on matches so that reports don't have to drop those matches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import ELO_START
from touchline.functions.matches import SIDES, explode_sides
from touchline.runtime import materialize

# Weights, in equivalent matches, of one year's published ratings and of the prior that a team is average.
PUBLISHED_WEIGHT = 20
AVERAGE_WEIGHT = 4

# Team strength drifts slowly, so evidence within NEAR_YEARS gets full weight and the rest gets FAR_WEIGHT.
NEAR_YEARS = 8
FAR_WEIGHT = 0.15

# Clip goal margins here, since wider margins add no information about team strength.
MAX_GOAL_MARGIN = 8

# Shrink the fitted scale toward a prior worth PRIOR_SIDES pseudo-observations at a typical rating
# difference. The cap keeps points per goal finite even when ratings barely predict results.
PRIOR_POINTS_PER_GOAL = 250
PRIOR_SIDES = 100
TYPICAL_LEAD = 200
MAX_POINTS_PER_GOAL = 2500


@dataclass(frozen=True)
class _RatingScale:
    """Parameters for converting match results to rating points."""

    average_rating: float
    points_per_goal: float
    goals_for_hosting: float


def estimate_ratings(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return an ``estimated_rating`` for each match side whose rating is null or a placeholder.

    Each result against a rated opponent implies a rating: the opponent's rating plus the goal difference,
    net of home advantage, in rating points. The estimate is a weighted mean of these implied ratings, any
    ratings published for the team at other times, and the average rating. A match's own result is excluded
    to avoid leakage when the estimate is used to analyze that match. ``evidence`` is the supporting weight
    in equivalent matches; at 0 the estimate equals the average rating.
    """
    sides = _explode_sides(matches)
    unrated = sides.filter("rating IS NULL OR rating <= 0")
    is_informative = F.expr("opponent_rating > 0 AND team_id <> opponent_id")
    informative = sides.filter(is_informative)
    scale = _fit_rating_scale(informative.filter("rating > 0"))

    adjusted_margin = F.col("margin") - F.col("advantage") * scale.goals_for_hosting
    implied_rating = F.col("opponent_rating") + adjusted_margin * scale.points_per_goal
    result_evidence = informative.select(
        "team_id", "year", F.lit(1).alias("weight"), implied_rating.alias("value")
    )
    published_evidence = (
        ratings.filter("rating > 0")
        .groupBy(
            F.col("country_id").alias("team_id"), F.year("rating_date").alias("year")
        )
        .agg(F.lit(PUBLISHED_WEIGHT).alias("weight"), F.avg("rating").alias("value"))
    )
    years_to_impute = unrated.selectExpr(
        "team_id", "year", "0 AS weight", "0D AS value"
    )

    pooled_evidence = (
        result_evidence.unionByName(published_evidence)
        .unionByName(years_to_impute)
        .groupBy("team_id", "year")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(weight * value) AS total"),
            F.expr("min(weight) = 0 AS requested"),
        )
        .withColumns(
            {
                "weight": _weighted_sum_over_years("weight"),
                "total": _weighted_sum_over_years("total"),
            }
        )
        .filter("requested")
        .transform(materialize, "pooled-evidence")
    )
    evidence = F.col("weight") - F.when(is_informative, 1).otherwise(0)
    weighted_sum = F.col("total") - F.when(is_informative, implied_rating).otherwise(0)
    estimate = (weighted_sum + AVERAGE_WEIGHT * scale.average_rating) / (
        evidence + AVERAGE_WEIGHT
    )
    return unrated.join(pooled_evidence, ["team_id", "year"]).select(
        *("match_id", "side", "team_id", "match_date"),
        F.greatest(F.round(estimate), F.lit(1))
        .try_cast("int")
        .alias("estimated_rating"),
        F.round(evidence, 2).alias("evidence"),
    )


def with_estimates(
    matches: DataFrame, estimates: DataFrame, min_evidence: float
) -> DataFrame:
    """Apply the ``estimate_ratings`` results that meet ``min_evidence``, so any report can use the matches."""
    match_estimates = (
        estimates.filter(F.col("evidence") >= min_evidence)
        .groupBy("match_id")
        .agg(
            *(
                F.expr(
                    f"max(estimated_rating) FILTER (WHERE side = '{side}') AS {side}_estimate"
                )
                for side in SIDES
            )
        )
        .transform(materialize, "match-estimates")
    )
    imputed_columns = {
        f"{side}_team_rating": F.coalesce(f"{side}_estimate", f"{side}_team_rating")
        for side in SIDES
    }
    return (
        matches.join(match_estimates, "match_id", "left")
        .withColumns(imputed_columns)
        .select(*matches.columns)
    )


def _explode_sides(matches: DataFrame) -> DataFrame:
    sides = explode_sides(
        "side",
        "team_id",
        "opponent_id",
        "goals_for",
        "goals_against",
        "rating",
        "opponent_rating",
        "advantage",
    )
    clipped_margin = f"least(greatest(bigint(goals_for) - goals_against, -{MAX_GOAL_MARGIN}), {MAX_GOAL_MARGIN})"
    return matches.select("match_id", "match_date", sides).withColumns(
        {"year": F.year("match_date"), "margin": F.expr(clipped_margin)}
    )


def _weighted_sum_over_years(column: str) -> Column:
    """Sum a team's yearly values, down-weighting distant years. The windows hold one row per year."""
    team_window = Window.partitionBy("team_id")
    near_window = team_window.orderBy("year").rangeBetween(-NEAR_YEARS, NEAR_YEARS)
    return FAR_WEIGHT * F.sum(column).over(team_window) + (1 - FAR_WEIGHT) * F.sum(
        column
    ).over(near_window)


def _fit_rating_scale(rated_sides: DataFrame) -> _RatingScale:
    """Fit the rating scale on matches where both ratings are known."""
    terms = (
        "1",
        "rating",
        "lead * margin",
        "lead * lead",
        "advantage * margin",
        "advantage * lead",
        "abs(advantage)",
    )
    with_lead = rated_sides.selectExpr("*", "double(rating) - opponent_rating AS lead")
    totals = with_lead.selectExpr(
        *(f"coalesce(sum({term}), 0)" for term in terms)
    ).first()
    (
        num_sides,
        sum_rating,
        sum_lead_margin,
        sum_lead_sq,
        sum_host_margin,
        sum_host_lead,
        num_non_neutral,
    ) = totals

    prior_sum_sq = PRIOR_SIDES * TYPICAL_LEAD**2
    slope = (sum_lead_margin + prior_sum_sq / PRIOR_POINTS_PER_GOAL) / (
        sum_lead_sq + prior_sum_sq
    )
    goals_per_point = max(slope, 1 / MAX_POINTS_PER_GOAL)
    return _RatingScale(
        average_rating=(sum_rating + PRIOR_SIDES * ELO_START)
        / (num_sides + PRIOR_SIDES),
        points_per_goal=1 / goals_per_point,
        goals_for_hosting=(sum_host_margin - sum_host_lead * goals_per_point)
        / (num_non_neutral + PRIOR_SIDES),
    )
