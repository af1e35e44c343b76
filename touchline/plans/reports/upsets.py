"""Upset statistics and underdog rankings. Input matches must have ratings for both teams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import ALL, MAJOR_TOURNAMENTS, UPSET_RULE, UpsetRule
from touchline.functions import matches as match
from touchline.functions.numeric import percentage
from touchline.operators.ranking import top_n

SWEEP_GAPS = tuple(range(50, 501, 50))


def find_potential_upsets(
    rated_matches: DataFrame, rule: UpsetRule = UPSET_RULE
) -> DataFrame:
    """Return ``tournament_name``, ``underdog_team`` and ``is_upset`` for upset-eligible matches in the majors."""
    return rated_matches.filter(
        match.is_major_tournament() & match.is_upset_eligible(rule)
    ).select(
        "tournament_name",
        match.underdog_value("home_team", "away_team").alias("underdog_team"),
        (~match.favorite_won()).alias("is_upset"),
    )


def count_upsets(eligible_matches: DataFrame, group_col: str) -> DataFrame:
    """Count eligible matches and upsets by ``group_col`` and underdog."""
    return eligible_matches.groupBy(group_col, "underdog_team").agg(
        F.count("*").alias("underdog_matches"),
        F.count_if("is_upset").alias("underdog_upsets"),
    )


def underdog_records(
    rated_matches: DataFrame,
    tournament: str | None = None,
    rule: UpsetRule = UPSET_RULE,
) -> DataFrame:
    """Compute each underdog's upset percentage per ``selection``.

    If ``tournament`` names a major, only that one is selected. Any other name combines the six majors as
    ``All``. If it is ``None``, all seven selections are computed in one pass.
    """
    eligible_matches = find_potential_upsets(rated_matches, rule)
    if tournament is None:
        selected = eligible_matches.withColumn(
            "selection", F.explode(F.array("tournament_name", F.lit(ALL)))
        )
    elif tournament in MAJOR_TOURNAMENTS:
        selected = eligible_matches.filter(
            F.col("tournament_name") == tournament
        ).withColumn("selection", F.lit(tournament))
    else:
        selected = eligible_matches.withColumn("selection", F.lit(ALL))
    counts = count_upsets(selected, "selection").filter(
        F.col("underdog_matches") >= rule.min_matches
    )
    return counts.withColumn(
        "underdog_upset_pct", percentage("underdog_upsets", "underdog_matches")
    )


def best_underdogs(
    rated_matches: DataFrame,
    tournament: str | None = None,
    rule: UpsetRule = UPSET_RULE,
    top: int = 5,
) -> DataFrame:
    """Return the top teams by nonzero upset percentage, for one selection or for each major tournament."""
    records = underdog_records(rated_matches, tournament, rule).filter(
        "underdog_upset_pct > 0"
    )
    if tournament is None:
        records = records.filter(F.col("selection") != ALL)
    return top_n(
        records, ["selection"], [F.desc("underdog_upset_pct"), "underdog_team"], top
    ).selectExpr(
        "selection AS tournament_name",
        "position",
        "underdog_team",
        "underdog_matches",
        "underdog_upsets",
        "underdog_upset_pct",
    )


def rank_underdogs_by_wilson_bound(
    records: DataFrame, top: int = 5, z: float = 1.96
) -> DataFrame:
    """Rank ``underdog_records`` by the lower bound of the Wilson score interval for their upset rate.

    Ranking many teams by raw percentage favors small samples. With the lower bound, 30 upsets in 50
    matches rank above 4 in 6. The default ``z`` gives a 95% confidence interval.
    """
    match_count = F.col("underdog_matches").cast("double")
    upset_count = F.col("underdog_upsets")
    center = (upset_count + z**2 / 2) / (match_count + z**2)
    half_width = (
        z
        * F.sqrt(upset_count * (match_count - upset_count) / match_count + z**2 / 4)
        / (match_count + z**2)
    )
    intervals = records.filter(upset_count > 0).withColumns(
        {"share_low": center - half_width, "share_high": center + half_width}
    )
    return top_n(
        intervals, ["selection"], [F.desc("share_low"), "underdog_team"], top
    ).select(
        "selection",
        "position",
        "underdog_team",
        "underdog_matches",
        "underdog_upsets",
        "share_low",
        "share_high",
    )


def threshold_sweep(
    rated_matches: DataFrame, gaps: Sequence[int] = SWEEP_GAPS
) -> DataFrame:
    """Compute each major's upset rate for all threshold pairs from ``gaps`` with ``draw_gap >= loss_gap``.

    Matches are pre-aggregated by gap, so thresholds are exploded over a small histogram, not every match.
    """
    histogram = (
        rated_matches.filter(match.is_major_tournament())
        .groupBy(
            "tournament_name",
            match.is_draw().alias("is_draw"),
            F.least(match.rating_gap(), F.lit(max(gaps))).alias("gap"),
        )
        .agg(
            F.count("*").alias("matches"),
            F.count_if(~match.favorite_won()).alias("upsets"),
        )
    )
    thresholds = F.explode(F.lit(sorted(set(gaps))))
    return (
        histogram.withColumn("loss_gap", thresholds)
        .withColumn("draw_gap", thresholds)
        .filter("draw_gap >= loss_gap AND gap >= IF(is_draw, draw_gap, loss_gap)")
        .groupBy("tournament_name", "loss_gap", "draw_gap")
        .agg(F.sum("matches").alias("matches"), F.sum("upsets").alias("upsets"))
        .withColumn("upset_share", F.expr("upsets / matches"))
    )


def most_surprising_wins(
    rated_matches: DataFrame, rule: UpsetRule = UPSET_RULE, top: int = 10
) -> DataFrame:
    """Return each tournament's top underdog wins by rating gap, excluding matches with placeholder ratings."""
    wins = rated_matches.filter(
        match.has_real_ratings() & match.underdog_won() & match.is_upset_eligible(rule)
    ).select(
        "tournament_name",
        "match_id",
        "match_date",
        match.underdog_value("home_team", "away_team").alias("underdog_team"),
        match.favorite_value("home_team", "away_team").alias("favorite_team"),
        match.underdog_value("home_team_score", "away_team_score").alias(
            "underdog_goals"
        ),
        match.favorite_value("home_team_score", "away_team_score").alias(
            "favorite_goals"
        ),
        match.rating_gap().cast("int").alias("rating_gap"),
    )
    ranked = top_n(
        wins, ["tournament_name"], [F.desc("rating_gap"), "match_date", "match_id"], top
    )
    return ranked.select("tournament_name", "position", *wins.columns[1:])


def overperformance(rated_matches: DataFrame, min_matches: int = 6) -> DataFrame:
    """Compare actual points with rating-based expected points per team and major tournament."""
    appearances = rated_matches.filter(
        match.is_major_tournament()
        & match.has_real_ratings()
        & match.has_distinct_teams()
    ).select(
        "tournament_name",
        match.explode_sides(
            "team", "goals_for", "goals_against", "rating", "opponent_rating"
        ),
    )
    return (
        appearances.groupBy("tournament_name", "team")
        .agg(
            F.count("*").alias("matches"),
            F.sum(match.points("goals_for", "goals_against")).alias("earned"),
            F.sum(match.expected_points(F.expr("rating - opponent_rating"))).alias(
                "expected"
            ),
        )
        .filter(F.col("matches") >= min_matches)
        .withColumn("performance_ratio", F.try_divide("earned", "expected"))
    )
