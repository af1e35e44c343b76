"""Match and rating views shared by the reports.

The views are lazy, so Catalyst can push each report's predicates and projections down to the Parquet scan.
"""

from pyspark.sql import DataFrame

from touchline.config import MATCH_WINDOW, RATING_WINDOW, DateWindow
from touchline.functions.matches import is_rated
from touchline.functions.numeric import in_window
from touchline.plans.load.dimensions import with_names, with_team_names
from touchline.schemas import COUNTRIES, TOURNAMENTS
from touchline.sources.tables import Warehouse

DETAIL_COLUMNS = (
    "match_date",
    "tournament_name",
    "home_team",
    "away_team",
    "home_team_score",
    "away_team_score",
    "home_team_rating",
    "away_team_rating",
)


def tournament_matches(warehouse: Warehouse) -> DataFrame:
    """Inner join matches to the tournament dimension to add ``tournament_name``."""
    return with_names(
        warehouse.matches,
        warehouse.tournaments,
        TOURNAMENTS,
        "inner",
        tournament_name="tournament_id",
    )


def detailed_matches(warehouse: Warehouse) -> DataFrame:
    """Inner join matches to the dimension tables to add tournament, home team and away team names."""
    # Join tournaments first, so a tournament filter reduces the rows before the team lookups.
    return with_team_names(tournament_matches(warehouse), warehouse.countries, "inner")


def filter_rated_matches(
    matches: DataFrame, window: DateWindow = MATCH_WINDOW
) -> DataFrame:
    """Filter to matches in the date window where both teams are rated."""
    return matches.filter(is_rated() & in_window("match_date", window))


def named_ratings(
    warehouse: Warehouse, window: DateWindow = RATING_WINDOW
) -> DataFrame:
    """Inner join ratings in the date window to the country dimension to add ``country_name``."""
    ratings = warehouse.ratings.filter(in_window("rating_date", window))
    return with_names(
        ratings, warehouse.countries, COUNTRIES, "inner", country_name="country_id"
    )


def register_views(warehouse: Warehouse) -> None:
    """Register the four warehouse tables and ``match_details`` as temp views for ``spark.sql``."""
    warehouse.register_views()
    detailed_matches(warehouse).select(*DETAIL_COLUMNS).createOrReplaceTempView(
        "match_details"
    )
