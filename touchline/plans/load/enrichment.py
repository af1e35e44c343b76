"""Enrich matches with point-in-time ratings for both teams."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.matches import SIDES, explode_sides
from touchline.operators.asof import asof_join, build_asof_history
from touchline.operators.sweep import Sweep
from touchline.runtime import materialize


def history_by_name(ratings: DataFrame) -> DataFrame:
    """Prepare cleaned ratings for as-of joins by team name; the highest ``src_seq`` breaks same-day ties."""
    return build_asof_history(ratings, "country", "rating_date", "src_seq", ["rating"])


def history_by_id(ratings: DataFrame) -> DataFrame:
    """Prepare stored ratings for as-of joins by team id; the highest ``rating_id`` breaks same-day ties."""
    return build_asof_history(
        ratings, "country_id", "rating_date", "rating_id", ["rating"]
    )


def filter_to_playing_teams(
    ratings: DataFrame, key: str, matches: DataFrame, team_suffix: str = "team"
) -> DataFrame:
    """Filter to ratings whose ``key`` is a team in ``matches``, reducing the shuffle for small batches."""
    # Joining on the key itself would leave the ratings partitioned by it, so Spark would aggregate a
    # hot key's history in one task. Hash collisions are harmless: they only retain some unused ratings.
    team_hashes = (
        matches.select(explode_sides(team_suffix))
        .select(F.xxhash64(team_suffix).alias("team_hash"))
        .distinct()
    )
    return ratings.join(
        materialize(team_hashes, "playing-teams"),
        F.xxhash64(key) == F.col("team_hash"),
        "left_semi",
    )


def attach_ratings(
    matches: DataFrame,
    history: DataFrame,
    team_suffix: str,
    same_day: bool = True,
    fetch: Mapping[str, str] | None = None,
) -> DataFrame:
    """Set ``home_team_rating`` and ``away_team_rating`` to the ratings as of ``match_date``.

    ``team_suffix`` is ``"team"`` to join by name or ``"team_id"`` to join by id. A match-day rating
    already reflects the result, so pass ``same_day=False`` to avoid leakage in evaluation or forecasting.
    ``fetch`` overrides the default column mapping ``{"team_rating": "rating"}``; outputs are prefixed by side.
    """
    for side in SIDES:
        columns = {
            f"{side}_{name}": source
            for name, source in (fetch or {"team_rating": "rating"}).items()
        }
        matches = asof_join(
            matches.drop(*columns),
            history,
            f"{side}_{team_suffix}",
            "match_date",
            columns,
            same_day,
        )
    return matches


def attach_ratings_by_sweep(
    matches: DataFrame, sweep: Sweep, team_suffix: str
) -> DataFrame:
    """Set both ratings like ``attach_ratings``, using one shuffle that also partitions the matches by date."""
    return sweep.attach(
        matches, **{f"{side}_team_rating": f"{side}_{team_suffix}" for side in SIDES}
    )


def enrich_results(results: DataFrame, ratings: DataFrame) -> DataFrame:
    """Enrich cleaned results with each team's rating as of the match date, or null if it had none."""
    return attach_ratings(results, history_by_name(ratings), "team")


def attach_pre_match_ratings(results: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each match with both teams' latest ratings and rating dates from before the match date."""
    matches = results.select("src_seq", "match_date", "home_team", "away_team")
    rating_columns = {"rating": "rating", "rating_date": "rating_date"}
    return attach_ratings(
        matches, history_by_name(ratings), "team", same_day=False, fetch=rating_columns
    )
