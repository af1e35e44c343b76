"""Datasets for the rating charts, limited to ratings of known teams within the date window."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import RATING_WINDOW, DateWindow
from touchline.functions.numeric import in_window
from touchline.operators.ranking import top_n
from touchline.plans.reports.views import named_ratings
from touchline.runtime import materialize
from touchline.sources.tables import Warehouse


def ratings_by_date(
    warehouse: Warehouse, window: DateWindow = RATING_WINDOW
) -> DataFrame:
    """Return ratings with team names in date order. Also sorting by id lets a skewed date span partitions."""
    sorted_ratings = named_ratings(warehouse, window).orderBy(
        "rating_date", "rating_id"
    )
    return sorted_ratings.select("rating_date", "country_name", "rating")


def team_rating_series(
    warehouse: Warehouse,
    teams: Sequence[str] | None,
    window: DateWindow = RATING_WINDOW,
) -> DataFrame:
    """Return the selected teams' ratings in date order, or no rows if ``teams`` is empty or ``None``."""
    # Materialize so Spark knows this side is small and can filter the ratings without a shuffle.
    selected_countries = materialize(
        warehouse.countries.filter(F.col("country_name").isin(list(teams or ()))),
        "chosen",
    )
    return ratings_by_date(replace(warehouse, countries=selected_countries), window)


def latest_top_ratings(
    warehouse: Warehouse, window: DateWindow = RATING_WINDOW, top: int = 10
) -> DataFrame:
    """Return the top positive ratings on the latest rating date. Teams not rated that day are excluded."""
    latest_date = _rated_teams(warehouse, window).agg(F.max("last_rated")).scalar()
    latest_ratings = named_ratings(warehouse, window).filter(
        (F.col("rating_date") == latest_date) & (F.col("rating") > 0)
    )
    ranked = top_n(latest_ratings, [], [F.desc("rating"), "country_name"], top)
    return ranked.select("position", "rating_date", "country_name", "rating")


def selectable_teams(
    warehouse: Warehouse, window: DateWindow = RATING_WINDOW
) -> DataFrame:
    return _rated_teams(warehouse, window).select("country_name").distinct()


def _rated_teams(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    ratings = warehouse.ratings.filter(in_window("rating_date", window))
    last_rated_dates = ratings.groupBy("country_id").agg(
        F.max("rating_date").alias("last_rated")
    )
    return last_rated_dates.join(warehouse.countries, "country_id")
