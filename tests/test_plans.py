"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from touchline.catalog import JOBS
from touchline.operators.asof import asof_join, build_asof_history
from touchline.operators.joins import lookup
from touchline.runtime import session_settings

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield explain


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    scans = [
        line
        for line in plan_of(JOBS["top_underdogs"](spark, small_dir)).splitlines()
        if "FileScan" in line
    ]
    [matches_scan] = [scan for scan in scans if "stored_matches" in scan]
    [tournaments_scan] = [scan for scan in scans if "stored_tournaments" in scan]
    assert "GreaterThanOrEqual(match_date,2000-01-01)" in matches_scan
    assert "winner_id" not in matches_scan and "location_country_id" not in matches_scan
    assert "In(tournament_name" in tournaments_scan


def test_raw_input_report_filters_before_asof_join(spark, small_dir, plan_of):
    assert "EqualTo(tournament,FIFA World Cup)" in plan_of(
        JOBS["upsets_from_raw"](spark, small_dir)
    )


def test_cleaning_parses_each_value_once_and_never_shuffles(spark, small_dir, plan_of):
    plan = plan_of(
        JOBS["clean_results"](spark, small_dir).filter("match_date > '2000-01-01'")
    )
    assert plan.count("RLIKE(home_score") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_home_and_away_joins_reuse_rating_history_exchange(spark, small_dir, plan_of):
    enriched = JOBS["clean_and_enrich"](spark, small_dir)
    enriched.collect()
    plan = plan_of(enriched)
    assert plan.count("FileScan") == 2 and "ReusedExchange" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(JOBS["biggest_upsets"](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "match_details",
        "resolve_match_keys",
        "constraint_check",
        "team_records",
        "top_ratings",
        "alias_candidates",
    ],
)
def test_jobs_do_not_require_broadcast_or_cartesian_joins(
    spark, small_dir, plan_of, name
):
    with session_settings(spark, LARGE_DATA_CONF):
        assert not re.search(
            "Broadcast|Cartesian", plan_of(JOBS[name](spark, small_dir))
        )


def test_lookup_and_asof_join_split_skewed_partitions(spark, plan_of):
    skewed_df = spark.range(90_000, numPartitions=12).selectExpr(
        "xxhash64(id) AS payload",
        "IF(id % 3 = 0, 0, id % 1000) AS team",
        "DATE '2010-06-11' AS day",
    )
    teams = spark.range(1000).select(
        "id", F.expr("DATE '2001-01-01' AS since"), F.expr("id * 2 AS value")
    )
    history = build_asof_history(teams, "id", "since", "value", ["value"])
    lookup_result = lookup(skewed_df, teams, "id", "value", found="team")
    asof_result = asof_join(skewed_df, history, "team", "day", {"found": "value"})
    with session_settings(spark, LARGE_DATA_CONF):
        for joined in (lookup_result, asof_result):
            assert all(row.found == 2 * row.team for row in joined.collect())
            assert "skew=true" in plan_of(joined)


def test_enrichment_uses_skew_joins_for_home_and_away_teams(spark, tmp_path, plan_of):
    def build_team_expr(remainder):
        return f"concat('Team ', IF(id % 3 = {remainder}, 0, id % 1000))"

    results = spark.range(90_000, numPartitions=12).selectExpr(
        *("xxhash64(id) AS src_seq", "'2010-06-11' AS result_date"),
        *(f"{build_team_expr(0)} AS home_team", f"{build_team_expr(1)} AS away_team"),
        *(
            "'1' AS home_score",
            "'0' AS away_score",
            "'Cup' AS tournament",
            "'Host' AS country",
        ),
    )
    ratings = spark.range(1000).selectExpr(
        "id AS src_seq",
        "'2001-01-01' AS rating_date",
        "concat('Team ', id) AS team",
        "string(id) AS rating",
    )
    results.write.parquet(f"{tmp_path}/raw_results.parquet")
    ratings.write.parquet(f"{tmp_path}/raw_ratings.parquet")
    with session_settings(spark, LARGE_DATA_CONF):
        enriched = JOBS["clean_and_enrich"](spark, str(tmp_path))
        for row in enriched.collect():
            assert (row.home_team, row.away_team) == (
                f"Team {row.home_team_rating}",
                f"Team {row.away_team_rating}",
            )
        assert plan_of(enriched).count("skew=true") == 2
