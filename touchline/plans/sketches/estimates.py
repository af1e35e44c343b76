"""Approximate quantiles, distinct counts and frequent pairings.

Each task aggregates its rows into fixed-size sketches, and only the sketches are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import ALL
from touchline.functions.matches import SIDES, rating_gap
from touchline.functions.numeric import decade, decade_label
from touchline.plans.teams.records import as_pairings

GAP_PERCENTILES = (25, 50, 75, 95)

# Merge frequent-item sketches in this many groups, so no single task receives a sketch from every map task.
_MERGE_GROUPS = 256


def gap_quantiles(rated_matches: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each tournament's rating gap percentiles with a relative rank error of ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        rating_gap(), [percentile / 100 for percentile in GAP_PERCENTILES], accuracy
    )
    per_tournament = rated_matches.groupBy("tournament_name").agg(
        F.count("*").alias("matches"), quantiles.alias("gaps")
    )
    percentile_exprs = [
        f"gaps[{index}] AS gap_p{percentile}"
        for index, percentile in enumerate(GAP_PERCENTILES)
    ]
    return per_tournament.selectExpr("tournament_name", "matches", *percentile_exprs)


def reach(matches: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate each tournament's distinct team and pairing counts, per decade and overall.

    Uses HyperLogLog with ``2 ** precision`` registers (0.8% standard error by default). All-time counts
    are computed by merging the per-decade sketches, which avoids a second scan.
    """
    pairing_hash = F.xxhash64(
        F.least("home_team_id", "away_team_id"),
        F.greatest("home_team_id", "away_team_id"),
    )
    per_decade = matches.groupBy(
        "tournament_name", decade("year(match_date)").alias("decade")
    ).agg(
        F.count("*").alias("matches"),
        F.hll_union(
            *(F.hll_sketch_agg(f"{side}_team_id", precision) for side in SIDES)
        ).alias("teams"),
        F.hll_sketch_agg(pairing_hash, precision).alias("pairings"),
    )
    return (
        per_decade.withColumn(
            "decade", F.explode(F.array(decade_label("decade"), F.lit(ALL)))
        )
        .groupBy("tournament_name", "decade")
        .agg(
            F.sum("matches").alias("matches"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(sketch_col)
                for sketch_col in ("teams", "pairings")
            ),
        )
    )


def frequent_pairings(matches: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Find pairings whose share of matches exceeds ``1 / one_in``, with their estimated counts.

    The sketches are sized so that summed counts overestimate by less than 0.14 times this threshold and
    underestimate by less than 0.27 times it. A cutoff at 0.7 times the threshold therefore has no false
    negatives, and no false positives below half the threshold.
    """
    max_items_tracked = 20 * one_in
    pairings = as_pairings(matches).selectExpr(
        "concat(string(team_a_id), ' ', string(team_b_id)) AS pairing"
    )
    total_matches = pairings.agg(F.count("*")).scalar()
    return (
        pairings.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k(pairing, {max_items_tracked}, {max_items_tracked}) AS frequent"
            )
        )
        .select(F.inline("frequent"))
        .groupBy("item")
        .agg(F.sum("count").alias("matches"))
        .filter(F.col("matches") > total_matches * 0.7 / one_in)
        .selectExpr(
            "bigint(split(item, ' ')[0]) AS team_a_id",
            "bigint(split(item, ' ')[1]) AS team_b_id",
            "matches",
        )
    )
