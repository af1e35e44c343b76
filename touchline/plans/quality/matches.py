"""Checks on the match table beyond key and not-null constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.matches import explode_sides, has_distinct_teams, winner_value
from touchline.plans.load.dimensions import with_team_names
from touchline.runtime import materialize
from touchline.sources.tables import Warehouse


def find_implausible_matches(matches: DataFrame) -> DataFrame:
    """Return one row per match and ``problem``, with the affected ``team_id`` where applicable.

    The problems are ``self_match``, ``negative_score``, ``wrong_winner`` (the stored winner does not
    match the score) and ``double_booked`` (the team plays another opponent on the same date).
    """
    checks = {
        "self_match": ~has_distinct_teams(),
        "negative_score": F.expr("home_team_score < 0 OR away_team_score < 0"),
        "wrong_winner": ~F.col("winner_id").eqNullSafe(
            winner_value("home_team_id", "away_team_id")
        ),
    }
    row_violations = (
        matches.withColumns(checks)
        .unpivot(
            ["match_id", "match_date", "home_team_id"], list(checks), "problem", "found"
        )
        .filter("found")
        .selectExpr(
            "match_id",
            "match_date",
            "problem",
            "IF(problem = 'self_match', home_team_id, NULL) AS team_id",
        )
    )

    sides = matches.filter(has_distinct_teams()).select(
        "match_id", "match_date", explode_sides("team_id", "opponent_id")
    )
    schedule_conflicts = (
        sides.groupBy("team_id", "match_date")
        .agg(
            F.expr(
                "IF(min(opponent_id) < max(opponent_id), 'double_booked', NULL) AS problem"
            )
        )
        .filter("problem IS NOT NULL")
        .transform(materialize, "clashes")
    )
    return row_violations.unionByName(
        sides.drop("opponent_id").join(schedule_conflicts, ["team_id", "match_date"])
    )


def count_fixture_changes(warehouse: Warehouse, results: DataFrame) -> DataFrame:
    """Count fixtures per year that a full load of ``results`` would add, drop, rescore or leave unchanged.

    Fixtures are keyed by date, home team and away team; duplicates use the last record's score. Stored
    and incoming rows are unioned and aggregated, which avoids join fan-out on duplicate keys.
    """
    fixture_keys = ["match_date", "home_team", "away_team"]
    # Pack both scores into one number, because a struct would force a sort-based aggregation.
    packed_score = f"home_team_score * {2**32} + (away_team_score + {2**31}) AS score"
    stored = with_team_names(warehouse.matches, warehouse.countries).selectExpr(
        *fixture_keys, packed_score, "match_id"
    )
    versions = (
        stored.unionByName(
            results.selectExpr(*fixture_keys, packed_score, "src_seq"),
            allowMissingColumns=True,
        )
        .groupBy(*fixture_keys)
        .agg(
            F.max_by("score", "match_id").alias("old"),
            F.max_by("score", "src_seq").alias("new"),
        )
    )
    return versions.groupBy(F.year("match_date").alias("year")).agg(
        F.expr("count_if(old IS NULL) AS added"),
        F.expr("count_if(new IS NULL) AS dropped"),
        F.expr("count_if(old <> new) AS rescored"),
        F.expr("count_if(old = new) AS unchanged"),
    )
