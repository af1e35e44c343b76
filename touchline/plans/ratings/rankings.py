"""Current and historical team rankings by rating."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.asof import with_validity_intervals
from touchline.operators.intervals import max_active_value
from touchline.operators.ranking import rank_descending, top_n
from touchline.plans.ratings.series import latest_rating_struct
from touchline.runtime import materialize

# Multiplier for packing a rating and an id into one key: a decimal literal over twice any 64-bit id.
_ID_SPACE = f"{10**20}BD"


def world_ranking(ratings: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank teams by their latest rating, excluding teams whose latest rating is a placeholder."""
    latest_ratings = (
        ratings.groupBy("country_id")
        .agg(latest_rating_struct().alias("held"), F.max("rating").alias("peak_rating"))
        .filter("held.rating > 0")
        .join(countries, "country_id")
        .select(
            "country_id",
            "country_name",
            "held.rating",
            "held.rating_date",
            "peak_rating",
        )
    )
    ranked = rank_descending(
        materialize(latest_ratings, "current-ratings"), "rating", "world_rank"
    )
    return ranked.select(
        "country_id",
        "country_name",
        "rating",
        "rating_date",
        "world_rank",
        "peak_rating",
    )


def year_end_leaders(
    ratings: DataFrame, countries: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` teams per year, ranked by their last rating in that year."""
    year_end_ratings = (
        ratings.groupBy("country_id", F.year("rating_date").alias("year"))
        .agg(latest_rating_struct()["rating"].alias("rating"))
        .filter("rating > 0")
        .join(countries, "country_id")
    )
    ranked = top_n(
        year_end_ratings,
        ["year"],
        [F.desc("rating"), "country_name", "country_id"],
        limit,
    )
    return ranked.select("year", "position", "country_id", "country_name", "rating")


def leader_spells(ratings: DataFrame) -> DataFrame:
    """Return the continuous periods in which one team was top-rated, breaking ties by lowest id.

    A rating is valid until the team's next one, so a team can become the leader without a new rating.
    """
    intervals = materialize(
        with_validity_intervals(
            ratings, "country_id", "rating_date", "rating_id", ["rating"]
        ),
        "spans",
    )
    # ``claim`` is a packed sort key that orders by rating, then by lower id. A struct would give the
    # same ordering, but taking its maximum would force a sort-based aggregation.
    keyed_intervals = intervals.selectExpr(
        "rating_date", "valid_to", f"rating * {_ID_SPACE} - country_id AS claim"
    )
    leaders = (
        max_active_value(keyed_intervals, "rating_date", "valid_to", "claim")
        .selectExpr(
            "rating_date AS start_date",
            "claim",
            f"int(round(claim / {_ID_SPACE})) AS start_rating",
        )
        .withColumn("country_id", F.expr(f"bigint(start_rating * {_ID_SPACE} - claim)"))
    )
    # An unpartitioned window is safe here because only one row per rating date remains.
    date_window = Window.orderBy("start_date")
    return (
        leaders.withColumn("previous_id", F.lag("country_id").over(date_window))
        .filter("country_id IS DISTINCT FROM previous_id")
        .select(
            "start_date",
            F.lead("start_date").over(date_window).alias("end_date"),
            "country_id",
            "start_rating",
        )
    )
