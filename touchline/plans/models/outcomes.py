"""Regression models of wins and goals on rating difference and home advantage, and match forecasts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import ELO_SCALE
from touchline.functions import matches as match
from touchline.operators.regression import LOGISTIC, POISSON, Fit, fit_glm
from touchline.plans.load.enrichment import attach_ratings, history_by_id
from touchline.runtime import run_in_parallel, materialize

_HOME_HOSTING = "CASE location_country_id WHEN home_team_id THEN 1 WHEN away_team_id THEN -1 ELSE 0 END"

# Smoothing pseudo-count for forecast calibration. A rating-difference band's observed rate carries
# as much weight as the model once the band has about this many occurrences of an outcome.
_BAND_PRIOR = 50


def win_curve(matches: DataFrame) -> DataFrame:
    """Fit a logistic regression of wins on ``lead`` (per 400 points) and ``hosting``, excluding draws."""
    decided = matches.filter(match.has_real_ratings() & ~match.is_draw())
    terms = {
        "lead": f"(home_team_rating - away_team_rating) / {ELO_SCALE}",
        "hosting": _HOME_HOSTING,
    }
    fit = fit_glm(
        decided, LOGISTIC, F.expr("int(home_team_score > away_team_score)"), terms
    )
    return _coefficient_table(matches.sparkSession, fit).withColumnRenamed(
        "observations", "matches"
    )


def fit_goal_factors(matches: DataFrame) -> DataFrame:
    """Fit a Poisson regression of goals per side.

    Returns the ``base`` rate in 2000 and multiplicative factors for ``lead``, ``hosting`` and ``decades``.
    """
    sides = matches.filter(
        match.has_real_ratings()
        & F.expr("home_team_score >= 0 AND away_team_score >= 0")
    ).select(
        "match_date",
        match.explode_sides("goals_for", "rating", "opponent_rating", "hosting"),
    )
    terms = {
        "base": "1",
        "lead": f"(rating - opponent_rating) / {ELO_SCALE}",
        "hosting": "hosting",
        "decades": "(year(match_date) - 2000) / 10",
    }
    fit = fit_glm(sides, POISSON, F.col("goals_for"), terms)
    coefficients = _coefficient_table(matches.sparkSession, fit)
    return coefficients.selectExpr(
        "term", "exp(coefficient) AS factor", "observations AS sides"
    )


def _coefficient_table(spark: SparkSession, fit: Fit) -> DataFrame:
    coefficients = fit.coefficients or dict.fromkeys(fit.terms)
    stack_args = [
        arg
        for term, value in coefficients.items()
        for arg in (F.lit(term), F.lit(value).cast("double"))
    ]
    return spark.range(1, numPartitions=1).select(
        F.stack(F.lit(len(coefficients)), *stack_args).alias("term", "coefficient"),
        F.lit(fit.observations).cast("bigint").alias("observations"),
    )


def forecasts(matches: DataFrame, ratings: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on matches before ``cutoff_date`` and predict outcome probabilities for the rest.

    Features use only the host and ratings from before the match date. One logistic model predicts
    a draw and another the winner given no draw. Predictions are then calibrated against the training
    data per 100-point band of rating difference, to correct bias that the smooth models miss.
    """
    rated_matches = attach_ratings(
        matches, history_by_id(ratings), "team_id", same_day=False
    )
    examples = materialize(
        rated_matches.select(
            "match_id",
            (F.col("match_date") < cutoff_date).alias("is_past"),
            F.coalesce(match.winner_value("'home'", "'away'"), F.lit("draw")).alias(
                "outcome"
            ),
            F.when(match.has_real_ratings(), match.home_rating_diff())
            .otherwise(0)
            .alias("lead"),
            F.floor(match.home_rating_diff() / 100).alias("band"),
            F.expr(_HOME_HOSTING).alias("hosting"),
            *(
                F.expr(f"IF({side}_team_rating > 0, 0, 1) AS {side}_unrated")
                for side in match.SIDES
            ),
        ),
        "examples",
    )
    train_df = examples.filter("is_past")
    outcome_probs = _fit_outcome_curves(train_df)
    corrections = train_df.groupBy(F.col("band").alias("seen_band")).agg(
        *(
            _correction_factor(outcome, prob).alias(outcome)
            for outcome, prob in outcome_probs.items()
        )
    )
    weights = {
        outcome: prob * F.coalesce(outcome, F.lit(1.0))
        for outcome, prob in outcome_probs.items()
    }
    normalized_probs = [
        f"{outcome} / (home + draw + away) AS p_{outcome}" for outcome in outcome_probs
    ]
    return (
        examples.filter("NOT is_past")
        .join(
            materialize(corrections, "corrections"),
            F.expr("band <=> seen_band"),
            "left",
        )
        .withColumns(weights)
        .selectExpr("match_id", "outcome", *normalized_probs)
    )


def _correction_factor(outcome: str, prob: Column) -> Column:
    """Aggregate to the smoothed observed/expected ratio, rounded to be stable across summation orders."""
    observed = F.count_if(F.col("outcome") == outcome)
    expected = F.sum(prob)
    return F.exp(F.round(F.log((observed + _BAND_PRIOR) / (expected + _BAND_PRIOR)), 6))


def _fit_outcome_curves(train_df: DataFrame) -> dict[str, Column]:
    # Clip the lead at 1200 points: larger values add no signal, and clipping keeps probabilities above 0.
    lead = f"least(greatest(lead / {ELO_SCALE}, -3), 3)"
    draw_terms = {
        "base": "1",
        "mismatch": f"pow({lead}, 2)",
        "unrated": "greatest(home_unrated, away_unrated)",
    }
    win_terms = {
        "base": "1",
        "lead": lead,
        **{term: term for term in ("hosting", "home_unrated", "away_unrated")},
    }
    decided = train_df.filter("outcome <> 'draw'")
    fits = run_in_parallel(
        train_df.sparkSession,
        lambda: fit_glm(
            train_df, LOGISTIC, F.expr("int(outcome = 'draw')"), draw_terms, penalty=1.0
        ),
        lambda: fit_glm(
            decided, LOGISTIC, F.expr("int(outcome = 'home')"), win_terms, penalty=1.0
        ),
    )
    draw_logit, win_logit = (fit.linear_predictor() for fit in fits)
    return {
        "home": _sigmoid(-draw_logit) * _sigmoid(win_logit),
        "draw": _sigmoid(draw_logit),
        "away": _sigmoid(-draw_logit) * _sigmoid(-win_logit),
    }


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
