"""Calibration and accuracy of rating-based match predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.config import GAP_BINS, RATING_WINDOW, DateWindow, GapBins
from touchline.functions import matches as match
from touchline.functions.numeric import in_window, percentage
from touchline.plans.load.enrichment import attach_ratings, history_by_id


def _count_by_gap_bin(
    matches: DataFrame, bins: GapBins, **conditions: Column
) -> DataFrame:
    """Count all matches and those meeting each condition per rating gap bin, ordered by bin."""
    return (
        matches.groupBy(match.gap_bin(bins).alias("bin"))
        .agg(
            F.count("*").alias("matches"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .filter("bin IS NOT NULL")
        .orderBy("bin")
        .select(
            match.gap_bin_label("bin", bins).alias("elo_gap_bin"),
            "matches",
            *conditions
        )
    )


def favorite_win_rates(
    matches: DataFrame, window: DateWindow = RATING_WINDOW, bins: GapBins = GAP_BINS
) -> DataFrame:
    """Return the higher-rated side's win percentage per rating gap bin, excluding draws."""
    decided = matches.filter(in_window("match_date", window) & ~match.is_draw())
    counts = _count_by_gap_bin(decided, bins, fav_wins=match.favorite_won())
    return counts.withColumn("fav_win_pct", percentage("fav_wins", "matches"))


def favorite_outcomes_before_kickoff(
    matches: DataFrame,
    ratings: DataFrame,
    window: DateWindow = RATING_WINDOW,
    bins: GapBins = GAP_BINS,
) -> DataFrame:
    """Count the favorite's wins, draws and losses, binned by rating gap as of the day before the match."""
    matches_in_window = matches.filter(in_window("match_date", window))
    rated_matches = attach_ratings(
        matches_in_window, history_by_id(ratings), "team_id", same_day=False
    )
    outcomes = {
        "fav_wins": match.favorite_won(),
        "draws": match.is_draw(),
        "fav_losses": match.underdog_won(),
    }
    counts = _count_by_gap_bin(rated_matches, bins, **outcomes)
    return counts.withColumn("fav_win_share", F.expr("fav_wins / matches"))


def forecast_scores(matches: DataFrame) -> DataFrame:
    """Return the yearly MSE and hit rate of Elo predictions, with the MSE of a constant 0.5 baseline."""
    actual_points = match.points("home_team_score", "away_team_score")
    decided = ~match.is_draw() & (match.home_rating_diff() != 0)
    return (
        matches.filter(match.has_real_ratings())
        .groupBy(F.year("match_date").alias("year"))
        .agg(
            F.count("*").alias("matches"),
            F.avg(
                (actual_points - match.expected_points(match.home_rating_diff())) ** 2
            ).alias("mean_squared_error"),
            F.avg((actual_points - 0.5) ** 2).alias("baseline_error"),
            F.count_if(decided).alias("decided"),
            F.try_divide(
                F.count_if(decided & match.favorite_won()), F.count_if(decided)
            ).alias("hit_rate"),
        )
    )
