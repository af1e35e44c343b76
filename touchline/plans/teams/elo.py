"""Recompute a consistent Elo rating history using only match results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import ELO_START
from touchline.functions.matches import expected_points, points
from touchline.plans.teams.records import as_pairings
from touchline.runtime import scratch_folder

_STANDINGS_SCHEMA = "team_id bigint, matches bigint, rating double"

# Maximum number of standings rows, summed over all years, to broadcast through the driver.
_BROADCAST_ROWS = 1_000_000


def yearly_elo(
    matches: DataFrame, season_k_factor: int = 400, full_season_matches: int = 20
) -> DataFrame:
    """Compute each team's Elo ``rating`` at the end of every ``year`` in which it played.

    Ratings start at 1500 and are updated simultaneously at year end by
    ``season_k_factor * (actual points - expected points) / max(matches played, full_season_matches)``.

    Each year depends on the previous one, so it runs as a separate job. The job reads only that year's
    pairings partition and writes the standings of all teams, which also truncates the lineage.
    """
    spark = matches.sparkSession
    scratch_dir = scratch_folder(spark, "elo")
    pairings = (
        as_pairings(matches)
        .groupBy(F.year("match_date").alias("year"), "team_a_id", "team_b_id")
        .agg(
            F.count("*").alias("meetings"),
            F.sum(points("a_goals", "b_goals")).alias("a_points"),
        )
    )
    pairings.hint("rebalance", "year").write.partitionBy("year").parquet(
        f"{scratch_dir}/pairings"
    )
    pairings = spark.read.schema(pairings.schema).parquet(f"{scratch_dir}/pairings")
    appearances = pairings.selectExpr(
        "year", "explode(array(team_a_id, team_b_id)) AS team_id"
    )
    team_count = appearances.agg(F.approx_count_distinct("team_id")).first()[0]
    years = sorted(row.year for row in pairings.select("year").distinct().collect())

    # Build the expressions once: for a year with few matches, building the plan costs as much as running it.
    join_on_a = F.expr("a.team_id = team_a_id")
    join_on_b = F.expr("b.team_id = team_b_id")
    rating_diff = F.expr(
        f"coalesce(a.rating, {ELO_START}) - coalesce(b.rating, {ELO_START})"
    )
    residual = F.col("a_points") - F.col("meetings") * expected_points(rating_diff)
    team_residuals = F.stack(
        F.lit(2), "team_a_id", "meetings", residual, "team_b_id", "meetings", -residual
    ).alias("team_id", "matches", "surplus")
    rating_delta_sql = f"{season_k_factor} * coalesce(sum(surplus), 0) / greatest(sum(matches), {full_season_matches})"
    year_end_exprs = [
        F.expr("sum(matches) AS matches"),
        F.expr(f"coalesce(max(rating), {ELO_START}) + {rating_delta_sql} AS rating"),
    ]

    reader = spark.read.schema(_STANDINGS_SCHEMA)
    prior_ratings = reader.parquet().drop("matches")
    for year in years:
        year_pairings = pairings.filter(f"year = {year}")
        rating_lookup = (
            prior_ratings
            if team_count * len(years) <= _BROADCAST_ROWS
            else prior_ratings.hint("shuffle_hash")
        )
        rated_pairings = year_pairings.join(
            rating_lookup.alias("a"), join_on_a, "left"
        ).join(rating_lookup.alias("b"), join_on_b, "left")
        standings = (
            rated_pairings.select(team_residuals)
            .unionByName(prior_ratings, allowMissingColumns=True)
            .groupBy("team_id")
            .agg(*year_end_exprs)
        )
        standings.write.parquet(f"{scratch_dir}/standings/year={year}")
        prior_ratings = reader.parquet(f"{scratch_dir}/standings/year={year}").drop(
            "matches"
        )

    standings_paths = [f"{scratch_dir}/standings"] if years else []
    history = spark.read.schema(f"{_STANDINGS_SCHEMA}, year int").parquet(
        *standings_paths
    )
    return history.filter("matches > 0").select("team_id", "year", "matches", "rating")
