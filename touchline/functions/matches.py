"""Column expressions derived from a match's score, rating and team columns.

Sums and differences use bigint to avoid overflow, since a score or rating can be any 32-bit integer.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.config import ELO_SCALE, MAJOR_TOURNAMENTS, GapBins, UpsetRule

SIDES = ("home", "away")

# SQL templates for per-team columns, where {own} is the team's side and {other} is its opponent's.
SIDE_COLUMNS = {
    "side": "'{own}'",
    "team": "{own}_team",
    "team_id": "{own}_team_id",
    "opponent_id": "{other}_team_id",
    "goals_for": "{own}_team_score",
    "goals_against": "{other}_team_score",
    "rating": "{own}_team_rating",
    "opponent_rating": "{other}_team_rating",
    "hosting": "int(location_country_id <=> {own}_team_id)",
    "advantage": "int(location_country_id <=> {own}_team_id) - int(location_country_id <=> {other}_team_id)",
}


def is_draw() -> Column:
    return F.expr("home_team_score = away_team_score")


def total_goals() -> Column:
    return F.expr("bigint(home_team_score) + away_team_score")


def goal_margin() -> Column:
    return F.expr("abs(bigint(home_team_score) - away_team_score)")


def winner_value(home_expr: str, away_expr: str) -> Column:
    """Return the winning side's value, or null for a draw."""
    return F.expr(
        f"CASE WHEN home_team_score > away_team_score THEN {home_expr} "
        f"WHEN home_team_score < away_team_score THEN {away_expr} END"
    )


def points(goals_for: str, goals_against: str) -> Column:
    """Return 1 for a win, 0.5 for a draw and 0 for a loss."""
    return F.expr(f"(signum(bigint({goals_for}) - {goals_against}) + 1) / 2")


def expected_points(rating_diff: Column) -> Column:
    """Return the Elo expected score for a side rated ``rating_diff`` above its opponent."""
    return 1 / (1 + F.pow(10.0, -rating_diff / ELO_SCALE))


def has_distinct_teams() -> Column:
    """False for anomalous records with the same home and away team."""
    return F.expr("home_team_id <> away_team_id")


def is_major_tournament() -> Column:
    return F.col("tournament_name").isin(*MAJOR_TOURNAMENTS)


def is_rated() -> Column:
    """True if both ratings are non-null, including the placeholder 0."""
    return F.expr("home_team_rating IS NOT NULL AND away_team_rating IS NOT NULL")


def has_real_ratings() -> Column:
    """True if both sides have a rating above the placeholder 0."""
    return F.expr("home_team_rating > 0 AND away_team_rating > 0")


def home_rating_diff() -> Column:
    return F.expr("bigint(home_team_rating) - away_team_rating")


def rating_gap() -> Column:
    return F.abs(home_rating_diff())


def favorite_value(home_expr: str, away_expr: str) -> Column:
    """Return the higher-rated side's value. With equal ratings the home side is the favorite."""
    return F.expr(f"IF(away_team_rating > home_team_rating, {away_expr}, {home_expr})")


def underdog_value(home_expr: str, away_expr: str) -> Column:
    return favorite_value(away_expr, home_expr)


def favorite_won() -> Column:
    return favorite_value(
        "home_team_score > away_team_score", "away_team_score > home_team_score"
    )


def underdog_won() -> Column:
    return underdog_value(
        "home_team_score > away_team_score", "away_team_score > home_team_score"
    )


def is_upset_eligible(rule: UpsetRule) -> Column:
    """True if the rating gap meets the threshold for the outcome. Other matches are excluded from all upset counts."""
    return rating_gap() >= F.when(is_draw(), rule.draw_gap).otherwise(rule.loss_gap)


def gap_bin(bins: GapBins) -> Column:
    """Return the 1-based bin index of the rating gap, or null for equal ratings or gaps beyond the last bin."""
    gap = rating_gap()
    return F.when(gap.between(1, bins.width * bins.count), F.ceil(gap / bins.width))


def gap_bin_label(bin_col: str, bins: GapBins) -> Column:
    """Format a bin index as a range label, such as ``51-100``."""
    return F.expr(
        f"format_string('%d-%d', ({bin_col} - 1) * {bins.width} + 1, {bin_col} * {bins.width})"
    )


def explode_sides(*columns: str) -> Column:
    """Explode each match into two rows, one per team.

    ``columns`` are keys of ``SIDE_COLUMNS``. Only the source columns they reference are read.
    """
    struct_fields = [
        ", ".join(
            f"{SIDE_COLUMNS[column].format(own=side, other=opponent_side)} AS {column}"
            for column in columns
        )
        for side, opponent_side in (SIDES, reversed(SIDES))
    ]
    return F.expr(
        f"inline(array(struct({struct_fields[0]}), struct({struct_fields[1]})))"
    )
