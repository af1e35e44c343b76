"""Data quality checks for stored ratings: anomalies and match coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.matches import explode_sides
from touchline.operators.asof import asof_join
from touchline.operators.ranking import histogram_median
from touchline.plans.load.enrichment import history_by_id


def find_rating_anomalies(ratings: DataFrame, spike_points: int = 150) -> DataFrame:
    """Flag ``conflict`` (differing values), ``not_positive`` and ``spike`` anomalies per team and date.

    A spike is at least ``spike_points`` above both adjacent positive ratings, or that far below both.
    """
    daily_ratings = (
        ratings.filter("country_id IS NOT NULL")
        .groupBy("country_id", "rating_date")
        .agg(
            F.expr("max_by(rating, rating_id) AS rating"),
            F.expr("min(rating) < max(rating) AS conflict"),
        )
    )
    # One row per day bounds the partition size. Placeholders are partitioned separately so lag/lead skip them.
    team_window = Window.partitionBy("country_id", "not_positive").orderBy(
        "rating_date"
    )
    rating = F.col("rating").cast("bigint")
    prev_diff = rating - F.lag("rating").over(team_window)
    next_diff = rating - F.lead("rating").over(team_window)
    is_spike = ((prev_diff >= spike_points) & (next_diff >= spike_points)) | (
        (prev_diff <= -spike_points) & (next_diff <= -spike_points)
    )
    return (
        daily_ratings.withColumn("not_positive", rating <= 0)
        .withColumn("spike", is_spike & (rating > 0))
        .unpivot(
            ["country_id", "rating_date", "rating"],
            ["conflict", "not_positive", "spike"],
            "problem",
            "found",
        )
        .filter("found")
        .select("country_id", "rating_date", "problem", "rating")
    )


def coverage_by_year(
    matches: DataFrame, ratings: DataFrame, stale_days: int = 365
) -> DataFrame:
    """Return yearly counts of match sides with missing, same-day or stale ratings, and the median rating age."""
    sides = matches.select("match_date", explode_sides("team_id"))
    joined = asof_join(
        sides,
        history_by_id(ratings),
        "team_id",
        "match_date",
        {"rated_on": "rating_date"},
    )
    age_histogram = joined.groupBy(
        F.year("match_date").alias("year"),
        F.datediff("match_date", "rated_on").alias("age"),
    ).count()
    return age_histogram.groupBy("year").agg(
        F.expr("sum(count) AS sides"),
        F.expr("sum(IF(age IS NULL, count, 0)) AS unrated"),
        F.expr("sum(IF(age = 0, count, 0)) AS same_day"),
        F.expr(f"sum(IF(age > {stale_days}, count, 0)) AS stale"),
        histogram_median("age", "count").alias("median_age_days"),
    )
