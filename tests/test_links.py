"""Tests that graph iterations shuffle node values without routing them through the driver or reshuffling edges."""

from tests.support import make_match, collect_sorted_rows
from tests.traffic import record_plans, get_shuffle_partitionings
from touchline.operators.links import resident_links
from touchline.plans.teams import jobs
from touchline.plans.teams.elo import yearly_elo

CYCLIC_MATCHES = [make_match(n, teams=(n % 4, (n + 1) % 4)) for n in range(7)]


def test_high_degree_node_is_split_across_partitions_and_reaches_each_neighbour_once(
    spark,
):
    edges_df = spark.range(200_000).selectExpr(
        "IF(id < 150000, 0, id) AS source", "id AS node", "2D AS weight"
    )
    with resident_links(edges_df) as propagate:
        flows_df = propagate(
            spark.range(200_000).selectExpr("id AS node", "id + 1D AS value")
        )
        assert (
            flows_df.filter("flow = IF(node < 150000, 2, 2 * node + 2)")
            .distinct()
            .count()
            == flows_df.count()
            == 200_000
        )
        partition_sizes_df = (
            flows_df.selectExpr("spark_partition_id() AS part").groupBy("part").count()
        )
        assert max(collect_sorted_rows(partition_sizes_df, "count")) < (150_000,)


def test_ranking_iterations_shuffle_only_scores_without_broadcasts(
    spark, data, monkeypatch
):
    plans = record_plans(monkeypatch)
    assert (
        jobs.win_network_rank(spark, data(stored_matches=CYCLIC_MATCHES)).count() == 4
    )
    iteration_plans = [plan for path, plan in plans if "iterate" in path]
    assert iteration_plans and not any("Broadcast" in plan for plan in iteration_plans)
    assert (
        sum(
            "(source" in shuffle and "ENSURE_REQUIREMENTS" in shuffle
            for shuffle in get_shuffle_partitionings(iteration_plans[-1])
        )
        == 1
    )


def test_yearly_elo_does_not_broadcast_large_standings(spark, monkeypatch):
    matches_df = spark.range(200_000).selectExpr(
        *("id AS match_id", "make_date(int(2001 + id % 4), 1, 1) AS match_date"),
        *(
            "2 * id AS home_team_id",
            "2 * id + 1 AS away_team_id",
            "1 AS home_team_score",
            "0 AS away_team_score",
        ),
    )
    plans = record_plans(monkeypatch)
    assert collect_sorted_rows(yearly_elo(matches_df).groupBy("rating").count()) == [
        (1490.0, 200_000),
        (1510.0, 200_000),
    ]
    assert ["Broadcast" in plan for path, plan in plans if "/standings/" in path] == [
        False
    ] * 4


def test_strength_iterations_shuffle_only_values_without_broadcasts(
    spark, data, monkeypatch
):
    plans = record_plans(monkeypatch)
    assert jobs.team_strengths(spark, data(stored_matches=CYCLIC_MATCHES)).count() == 4
    iteration_plans = [plan for path, plan in plans if "iterate" in path]
    assert iteration_plans and not any("Broadcast" in plan for plan in iteration_plans)
    assert (
        sum(
            "(source" in shuffle and "ENSURE_REQUIREMENTS" in shuffle
            for shuffle in get_shuffle_partitionings(iteration_plans[-1])
        )
        == 1
    )
