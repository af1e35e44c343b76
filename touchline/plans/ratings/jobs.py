"""Entry points for rating histories and rankings. ``data_dir`` is the warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.config import RATING_WINDOW, DateWindow
from touchline.plans.ratings import rankings, series
from touchline.schemas import RATINGS
from touchline.sources.tables import open_warehouse, read_stored


def rating_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ratings to contiguous validity intervals, each with the change from the previous rating."""
    return series.build_rating_periods(read_stored(spark, data_dir, RATINGS))


def quarterly_rating_series(
    spark: SparkSession, data_dir: str, window: DateWindow = RATING_WINDOW
) -> DataFrame:
    """Resample each team's ratings to quarter ends so that charts can compare teams."""
    return series.quarter_end_ratings(read_stored(spark, data_dir, RATINGS), window)


def current_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by their latest rating, including teams missing from the most recent snapshot."""
    warehouse = open_warehouse(spark, data_dir)
    return rankings.world_ranking(warehouse.ratings, warehouse.countries)


def year_end_top_ratings(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the highest-rated teams at the end of each year."""
    warehouse = open_warehouse(spark, data_dir)
    return rankings.year_end_leaders(warehouse.ratings, warehouse.countries, top)


def top_rated_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated team over time, with the start and end date of each period."""
    return rankings.leader_spells(read_stored(spark, data_dir, RATINGS))
