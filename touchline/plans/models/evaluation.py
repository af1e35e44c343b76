"""Evaluate models on held-out data to monitor their accuracy as the warehouse grows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.matches import SIDES, explode_sides
from touchline.plans.models.missing_ratings import estimate_ratings


def reliability(forecasts: DataFrame, num_bins: int = 10) -> DataFrame:
    """Measure calibration: mean predicted probability versus observed frequency, per outcome and probability bin."""
    probabilities = forecasts.selectExpr(
        "outcome AS actual",
        "stack(3, 'home', p_home, 'draw', p_draw, 'away', p_away) AS (outcome, chance)",
    )
    return probabilities.groupBy(
        "outcome", (F.floor(F.col("chance") * num_bins) / num_bins).alias("chance_from")
    ).agg(
        F.expr("count(*) AS forecasts"),
        F.expr("avg(chance) AS mean_chance"),
        F.expr("count_if(outcome = actual) / count(*) AS observed_share"),
    )


def evaluate_rating_estimates(
    matches: DataFrame, ratings: DataFrame, one_in: int = 5
) -> DataFrame:
    """Hold out all ratings of one in ``one_in`` teams, estimate them, and return error metrics per evidence bucket.

    The buckets start at 0, 1, 4, 16 and so on. ``baseline_rmse`` is the error from predicting
    the mean training rating for every held-out side.
    """

    def is_training_team(id_column: str) -> Column:
        return F.pmod(F.xxhash64(id_column), one_in) != 0

    masked_matches = matches.withColumns(
        {
            f"{side}_team_rating": F.when(
                is_training_team(f"{side}_team_id"), F.col(f"{side}_team_rating")
            )
            for side in SIDES
        }
    )
    training_ratings = ratings.filter(
        is_training_team("country_id") & F.expr("country_id IS NOT NULL AND rating > 0")
    )
    holdout = (
        matches.select("match_id", explode_sides("side", "team_id", "rating"))
        .filter(~is_training_team("team_id") & (F.col("rating") > 0))
        .drop("team_id")
    )
    predictions = estimate_ratings(masked_matches, training_ratings).join(
        holdout, ["match_id", "side"]
    )
    errors = predictions.select(
        F.expr(
            "IF(evidence < 1, 0, bigint(pow(4, floor(log(4, evidence))))) AS evidence_from"
        ),
        F.expr("double(estimated_rating) - rating AS error"),
        (training_ratings.agg(F.avg("rating")).scalar() - F.col("rating")).alias(
            "baseline_error"
        ),
    )
    return errors.groupBy("evidence_from").agg(
        F.expr("count(*) AS sides"),
        F.expr("avg(error) AS bias"),
        F.expr("sqrt(avg(error * error)) AS rmse"),
        F.expr("sqrt(avg(baseline_error * baseline_error)) AS baseline_rmse"),
    )
