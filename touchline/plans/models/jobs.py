"""Entry points for model jobs. Unless stated otherwise, ``data_dir`` holds a warehouse."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.config import RATING_WINDOW, DateWindow
from touchline.plans.load.cleaning import parse_ratings, parse_results
from touchline.plans.models import (
    evaluation,
    identities,
    missing_ratings,
    outcomes,
    trends,
)
from touchline.plans.reports.upsets import underdog_records
from touchline.plans.reports.views import (
    detailed_matches,
    filter_rated_matches,
    tournament_matches,
)
from touchline.schemas import MATCHES, RAW_RATINGS, RAW_RESULTS
from touchline.sources.tables import open_warehouse, read_raw, read_stored

FIRST_FORECAST_DAY = date(2020, 1, 1)


def fit_win_curve(
    spark: SparkSession, data_dir: str, window: DateWindow = RATING_WINDOW
) -> DataFrame:
    """Fit win probability as a smooth function of rating difference and home advantage, instead of binning."""
    return outcomes.win_curve(read_stored(spark, data_dir, MATCHES, window))


def fit_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model goals by rating difference, home advantage and era, to separate changes in play from changes in matchups."""
    return outcomes.fit_goal_factors(read_stored(spark, data_dir, MATCHES))


def predict_outcomes(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Train on the matches before ``first_day``, and forecast home win, draw and away win for the rest."""
    warehouse = open_warehouse(spark, data_dir)
    return outcomes.forecasts(warehouse.matches, warehouse.ratings, first_day)


def forecast_reliability(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Check the calibration of ``predict_outcomes`` by comparing its probabilities with observed frequencies."""
    return evaluation.reliability(predict_outcomes(spark, data_dir, first_day))


def fit_scoring_trends(
    spark: SparkSession, data_dir: str, tournament: str | None = None
) -> DataFrame:
    """Fit long-term trends in goals, margins and draws, with standard errors to assess significance."""
    return trends.fit_linear_trends(
        tournament_matches(open_warehouse(spark, data_dir)), tournament
    )


def scoring_era_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year of the strongest change point for each of goals, margins and draws."""
    return trends.find_change_points(read_stored(spark, data_dir, MATCHES))


def estimate_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a rating for every match side that lacks one, from its results against rated teams."""
    warehouse = open_warehouse(spark, data_dir)
    return missing_ratings.estimate_ratings(warehouse.matches, warehouse.ratings)


def upsets_with_estimates(
    spark: SparkSession, data_dir: str, min_evidence: float = 10.0
) -> DataFrame:
    """Build the underdog summary with imputed ratings, so that unrated teams are included."""
    warehouse = open_warehouse(spark, data_dir)
    estimates = missing_ratings.estimate_ratings(warehouse.matches, warehouse.ratings)
    imputed = replace(
        warehouse,
        matches=missing_ratings.with_estimates(
            warehouse.matches, estimates, min_evidence
        ),
    )
    return underdog_records(filter_rated_matches(detailed_matches(imputed)))


def missing_rating_accuracy(
    spark: SparkSession, data_dir: str, one_in: int = 5
) -> DataFrame:
    """Evaluate ``estimate_missing_ratings`` on held-out ratings to show how much evidence an estimate needs."""
    warehouse = open_warehouse(spark, data_dir)
    return evaluation.evaluate_rating_estimates(
        warehouse.matches, warehouse.ratings, one_in
    )


def learn_team_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an alias table, including renamed teams, from the raw inputs without the manually maintained aliases."""
    results = parse_results(read_raw(spark, data_dir, RAW_RESULTS), aliases={})
    ratings = parse_ratings(read_raw(spark, data_dir, RAW_RATINGS), aliases={})
    return identities.learn_aliases(results, ratings)
