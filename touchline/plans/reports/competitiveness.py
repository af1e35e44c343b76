"""Competitiveness of tournaments and their editions, measured by median rating gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import matches as match
from touchline.operators.ranking import histogram_median
from touchline.runtime import materialize


def median_gap_by_major(rated_matches: DataFrame) -> DataFrame:
    """Return the exact median rating gap for each major tournament, in ascending order."""
    gap_histogram = (
        rated_matches.filter(match.is_major_tournament())
        .groupBy("tournament_name", match.rating_gap().alias("gap"))
        .count()
    )
    return (
        gap_histogram.groupBy("tournament_name")
        .agg(
            F.sum("count").alias("matches"),
            histogram_median("gap", "count").alias("median_elo_gap"),
        )
        .orderBy("median_elo_gap", "tournament_name")
    )


def with_editions(matches: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Sessionize matches into tournament editions, adding each edition's start as ``first_date``.

    A gap longer than ``max_gap_days`` starts a new edition. A bucket of ``max_gap_days + 1`` days cannot
    contain such a gap, so it belongs to one edition and the window can run over buckets instead of matches.
    """
    bucketed = matches.withColumn(
        "slot", F.floor(F.unix_date("match_date") / (max_gap_days + 1))
    )
    bucket_bounds = bucketed.groupBy("tournament_name", "slot").agg(
        F.min("match_date").alias("opens"), F.max("match_date").alias("closes")
    )
    tournament_window = Window.partitionBy("tournament_name").orderBy("slot")
    gap_days = F.datediff("opens", F.lag("closes").over(tournament_window))
    editions = bucket_bounds.withColumn(
        "start", F.when(gap_days.isNull() | (gap_days > max_gap_days), F.col("opens"))
    ).select(
        "tournament_name",
        "slot",
        F.max("start").over(tournament_window).alias("first_date"),
    )
    return bucketed.join(
        materialize(editions, "editions"), ["tournament_name", "slot"]
    ).drop("slot")


def edition_summary(matches: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Return the date range, match and team counts, average goals and median rating gap per edition."""
    edition_keys = ["tournament_name", "first_date"]
    edition_matches = with_editions(matches, max_gap_days)
    gap_histogram = edition_matches.groupBy(
        *edition_keys, match.rating_gap().alias("gap")
    ).agg(
        F.count("*").alias("count"),
        F.sum(match.total_goals()).alias("goals"),
        F.max("match_date").alias("last_date"),
    )
    edition_stats = gap_histogram.groupBy(*edition_keys).agg(
        F.max("last_date").alias("last_date"),
        F.sum("count").alias("matches"),
        F.expr("sum(goals) / sum(count)").alias("avg_goals"),
        histogram_median("gap", "count").alias("median_elo_gap"),
    )
    sides = edition_matches.select(*edition_keys, match.explode_sides("team_id"))
    team_counts = sides.groupBy(*edition_keys).agg(
        F.count_distinct("team_id").alias("teams")
    )
    return edition_stats.join(team_counts, edition_keys).select(
        *edition_keys, "last_date", "matches", "teams", "avg_goals", "median_elo_gap"
    )
