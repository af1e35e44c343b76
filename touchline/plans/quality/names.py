"""Checks for team name mismatches between results and ratings, which leave matches unrated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.matches import explode_sides
from touchline.operators.similarity import edit_distance_join
from touchline.runtime import materialize


def name_mentions(results: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``team`` and ``day`` for every match side and rating; ``plays`` is true for match sides."""
    sides = results.select(
        explode_sides("team"),
        F.col("match_date").alias("day"),
        F.lit(True).alias("plays"),
    )
    return sides.unionByName(
        ratings.selectExpr("country AS team", "rating_date AS day", "false AS plays")
    )


def name_usage(results: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the ``sides`` and ``ratings`` counts and the date range for each cleaned ``team`` name."""
    return (
        name_mentions(results, ratings)
        .groupBy("team")
        .agg(
            F.expr("count_if(plays) AS sides"),
            F.expr("count_if(NOT plays) AS ratings"),
            F.expr("min(day) AS first_date"),
            F.expr("max(day) AS last_date"),
        )
    )


def find_unmatched_names(results: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return team names that appear only in the results or only in the ratings."""
    return (
        name_usage(results, ratings)
        .filter("sides = 0 OR ratings = 0")
        .selectExpr(
            "team",
            "IF(ratings = 0, 'results', 'ratings') AS only_in",
            "sides + ratings AS mentions",
            "first_date",
            "last_date",
        )
    )


def find_similar_rated_names(
    results: DataFrame, ratings: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Pair each unrated team name with every rated name within ``max_distance`` edits, ignoring case."""
    usage = materialize(name_usage(results, ratings).select("team", "ratings"), "names")
    unrated = usage.filter("ratings = 0").selectExpr("team AS unrated_name")
    rated = usage.filter("ratings > 0").selectExpr("team AS rated_name")
    return edit_distance_join(
        unrated, rated, "unrated_name", "rated_name", max_distance
    )
