"""Job entry points for the approximate reports. ``data_dir`` is the warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.config import MATCH_WINDOW, DateWindow
from touchline.plans.reports.views import filter_rated_matches, tournament_matches
from touchline.plans.sketches import estimates
from touchline.schemas import MATCHES
from touchline.sources.tables import open_warehouse, read_stored


def approx_gap_quantiles(
    spark: SparkSession, data_dir: str, window: DateWindow = MATCH_WINDOW
) -> DataFrame:
    """Estimate the quartiles and 95th percentile of the rating gap per tournament."""
    return estimates.gap_quantiles(
        filter_rated_matches(
            tournament_matches(open_warehouse(spark, data_dir, window)), window
        )
    )


def approx_tournament_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tournament's distinct team and pairing counts, per decade and overall."""
    return estimates.reach(tournament_matches(open_warehouse(spark, data_dir)))


def approx_top_rivalries(
    spark: SparkSession, data_dir: str, one_in: int = 10_000
) -> DataFrame:
    """Find the most frequent pairings without computing an exact count for every pair of teams."""
    return estimates.frequent_pairings(read_stored(spark, data_dir, MATCHES), one_in)
