"""PageRank and connected components on the match graph.

Matches are first aggregated to one edge per pairing. Each iteration then propagates the current team
values along the edges with map-side aggregation, so high-degree teams don't cause task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.matches import has_distinct_teams, is_draw, winner_value
from touchline.operators.components import connected_components
from touchline.operators.fixed_point import solve_fixed_point
from touchline.operators.joins import lookup
from touchline.operators.links import resident_links
from touchline.runtime import materialize


def page_rank_of_wins(matches: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score teams by PageRank, with edges directed from loser to winner. Scores sum to 1."""
    winner = winner_value("home_team_id", "away_team_id")
    loser = winner_value("away_team_id", "home_team_id")
    win_counts = (
        matches.filter(has_distinct_teams() & ~is_draw())
        .groupBy(winner.alias("winner"), loser.alias("loser"))
        .count()
        .transform(materialize, "defeats")
    )
    teams = (
        win_counts.selectExpr(
            "stack(2, winner, count, 0L, loser, 0L, count) AS (node, wins, losses)"
        )
        .groupBy("node")
        .agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
        .transform(materialize, "teams")
    )
    # Add zero-weight self-loops so teams with no wins still appear in each iteration's output.
    weighted_edges = (
        lookup(win_counts, teams, "node", "losses", "inner", losses="loser")
        .selectExpr("winner AS node", "loser AS source", "count / losses AS weight")
        .unionByName(teams.selectExpr("node", "node AS source", "0D AS weight"))
        .transform(materialize, "shares")
    )
    # Dangling nodes (unbeaten teams) and teleportation each add the same amount to every node. This only
    # scales the solution, so replace both terms with a constant 1 and normalize the scores at the end.
    updated_score = F.expr(f"1 + {damping}D * sum(flow) AS value")
    with resident_links(weighted_edges) as propagate:
        initial_scores = teams.selectExpr("node", "1D AS value")
        solution = solve_fixed_point(
            initial_scores,
            lambda scores: propagate(scores).groupBy("node").agg(updated_score),
        )
    normalized_score = F.col("value") / solution.agg(F.sum("value")).scalar()
    return teams.join(solution, "node").select(
        F.col("node").alias("team_id"),
        "wins",
        "losses",
        normalized_score.alias("score"),
    )


def find_team_pools(matches: DataFrame) -> DataFrame:
    """Group teams by connected component, using each component's lowest team id as ``pool_id``."""
    teams = connected_components(matches, "home_team_id", "away_team_id")
    pools = teams.groupBy("component").agg(
        F.min("node").alias("pool_id"), F.count("*").alias("pool_size")
    )
    return teams.join(materialize(pools, "pools"), "component").selectExpr(
        "node AS team_id", "pool_id", "pool_size"
    )
