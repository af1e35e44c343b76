"""Tests for the set containment join used to find teams that played on every day in a given set."""

import random

import pytest

from tests.support import collect_sorted_rows
from tests.traffic import record_plans
from touchline.operators.containment import containment_join
from touchline.plans.models.identities import find_cooccurring_names


@pytest.mark.parametrize(
    "limits",
    [{}, {"subsets_per_task": 4}, {"subsets_per_task": 30, "members_per_task": 9000}],
)
def test_containment_join_finds_all_supersets_of_each_subset(spark, limits):
    rng = random.Random(5)
    sets_by_id = {
        set_id: set(rng.sample(range(-20, 20), rng.randrange(1, 20)))
        for set_id in range(4500)
    }
    subset_rows = [
        (f"owner {n % 40}", rng.sample(range(-20, 22), rng.randrange(1, 7)))
        for n in range(60)
    ]
    subsets_df = spark.createDataFrame(subset_rows, "owner string, elements array<int>")
    members_df = spark.createDataFrame(
        [(set_id, element) for set_id in sets_by_id for element in sets_by_id[set_id]],
        "holder int, element int",
    )
    expected = {
        (owner, set_id)
        for owner, elements in subset_rows
        for set_id in sets_by_id
        if sets_by_id[set_id] >= set(elements)
    }
    assert collect_sorted_rows(
        containment_join(subsets_df, members_df, **limits)
    ) == sorted(expected)


def test_partial_match_day_overlaps_are_not_materialized(spark, monkeypatch):
    team_days_df = spark.range(300 * 200).selectExpr(
        "id div 200 AS name", "date_from_unix_date(int(id % 200)) AS day"
    )
    match_days_df = team_days_df.filter("pmod(xxhash64(name, day), 5) = 0")
    plans = record_plans(monkeypatch)
    candidates = collect_sorted_rows(
        find_cooccurring_names(
            match_days_df.filter("name % 10 = 0"), match_days_df, 300
        )
    )
    assert {(team, team) for team in range(0, 300, 10)} <= set(candidates)
    assert (
        sum(spark.read.parquet(path).count() for path, _ in plans)
        < match_days_df.count()
    )
