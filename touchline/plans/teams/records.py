"""Team records, head-to-head records and form. Matches with the same team on both sides are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.matches import explode_sides, has_distinct_teams
from touchline.operators.sequences import longest_runs, trailing_sums

_MATCH_ORDER = ["match_date", "match_id"]


def as_pairings(matches: DataFrame) -> DataFrame:
    """Normalize home and away teams to a canonical pair, where team ``a`` has the lower id."""
    return matches.filter(has_distinct_teams()).selectExpr(
        *_MATCH_ORDER,
        "least(home_team_id, away_team_id) AS team_a_id",
        "greatest(home_team_id, away_team_id) AS team_b_id",
        "IF(home_team_id < away_team_id, home_team_score, away_team_score) AS a_goals",
        "IF(home_team_id < away_team_id, away_team_score, home_team_score) AS b_goals",
    )


def _appearances(matches: DataFrame) -> DataFrame:
    return matches.filter(has_distinct_teams()).select(
        *_MATCH_ORDER, explode_sides("team_id", "goals_for", "goals_against")
    )


def all_time_records(matches: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each country's wins, draws, losses and goals, and the average rating of its rated opponents."""
    agg_exprs = {
        "played": "count(*)",
        "wins": "count_if(goals_for > goals_against)",
        "draws": "count_if(goals_for = goals_against)",
        "losses": "count_if(goals_for < goals_against)",
        "goals_for": "sum(goals_for)",
        "goals_against": "sum(goals_against)",
    }
    records = (
        matches.filter(has_distinct_teams())
        .select(
            explode_sides("team_id", "goals_for", "goals_against", "opponent_rating")
        )
        .groupBy(F.col("team_id").alias("country_id"))
        .agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()),
            F.expr(
                "avg(opponent_rating) FILTER (WHERE opponent_rating > 0) AS avg_opponent_rating"
            ),
        )
    )
    return countries.join(records, "country_id", "left").fillna(
        0, subset=list(agg_exprs)
    )


def pairing_records(matches: DataFrame) -> DataFrame:
    """Compute each pairing's head-to-head record and the winner of its latest match."""
    winner_sql = "CASE WHEN a_goals > b_goals THEN team_a_id WHEN a_goals < b_goals THEN team_b_id END"
    return (
        as_pairings(matches)
        .groupBy("team_a_id", "team_b_id")
        .agg(
            F.expr("count(*) AS matches"),
            F.expr("count_if(a_goals > b_goals) AS a_wins"),
            F.expr("count_if(a_goals = b_goals) AS draws"),
            F.expr("count_if(a_goals < b_goals) AS b_wins"),
            F.expr("sum(a_goals) AS a_goals"),
            F.expr("sum(b_goals) AS b_goals"),
            F.expr("min(match_date) AS first_date"),
            F.expr("max(match_date) AS last_date"),
            F.expr(
                f"max_by({winner_sql}, struct(match_date, match_id)) AS last_winner_id"
            ),
        )
    )


def recent_form(matches: DataFrame, window_size: int = 10) -> DataFrame:
    """For each match, compute both teams' rolling totals over their previous ``window_size`` matches."""
    measures = {
        "prior_matches": F.lit(1),
        "prior_wins": F.expr("int(goals_for > goals_against)"),
        "prior_draws": F.expr("int(goals_for = goals_against)"),
        "prior_goals_for": F.col("goals_for"),
        "prior_goals_against": F.col("goals_against"),
    }
    return trailing_sums(
        _appearances(matches), "team_id", _MATCH_ORDER, window_size, measures
    ).selectExpr(
        "match_id",
        "team_id",
        "match_date",
        *(
            f"int({column}) AS {column}"
            for column in ("prior_matches", "prior_wins", "prior_draws")
        ),
        "prior_goals_for",
        "prior_goals_against",
    )


def longest_unbeaten(matches: DataFrame) -> DataFrame:
    """Return each team's longest unbeaten streak, choosing the earliest on ties."""
    is_unbeaten = F.expr("goals_for >= goals_against")
    measures = {"wins": F.expr("int(goals_for > goals_against)")}
    return longest_runs(
        _appearances(matches), "team_id", _MATCH_ORDER, is_unbeaten, measures
    ).selectExpr(
        "team_id",
        "length AS matches",
        "wins",
        "first AS first_date",
        "last AS last_date",
        "is_open AS ongoing",
    )
