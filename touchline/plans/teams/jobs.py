"""Job entry points for team records, form and graph-based strengths. ``data_dir`` is the warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.config import RATING_WINDOW, DateWindow
from touchline.plans.teams import elo, network, records, strengths
from touchline.schemas import MATCHES
from touchline.sources.tables import open_warehouse, read_stored


def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's all-time record and average opponent rating."""
    warehouse = open_warehouse(spark, data_dir)
    return records.all_time_records(warehouse.matches, warehouse.countries)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams that have met, regardless of home side."""
    return records.pairing_records(read_stored(spark, data_dir, MATCHES))


def team_form(spark: SparkSession, data_dir: str, last: int = 10) -> DataFrame:
    """For each match, return both teams' form over their previous ``last`` matches."""
    return records.recent_form(read_stored(spark, data_dir, MATCHES), last)


def unbeaten_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest unbeaten streak and whether it is ongoing."""
    return records.longest_unbeaten(read_stored(spark, data_dir, MATCHES))


def recompute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute year-end Elo ratings from results, as published ratings have gaps and noisy early years."""
    return elo.yearly_elo(read_stored(spark, data_dir, MATCHES))


def team_strengths(
    spark: SparkSession, data_dir: str, window: DateWindow = RATING_WINDOW
) -> DataFrame:
    """Estimate opponent-adjusted team strengths by fitting a Bradley-Terry model to results in the window."""
    return strengths.fit_bradley_terry(read_stored(spark, data_dir, MATCHES, window))


def win_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score teams by PageRank on the win graph, as a cross-check on the ratings."""
    return network.page_rank_of_wins(read_stored(spark, data_dir, MATCHES))


def comparable_team_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the match graph. Ratings are only comparable within a component."""
    return network.find_team_pools(read_stored(spark, data_dir, MATCHES))
