"""Tests that rating lookup and ID assignment share one shuffle, and that merges do not shuffle unchanged rows."""

import random

import pytest

from tests.support import make_match, make_raw_result, collect_sorted_rows
from tests.traffic import record_plans, get_shuffle_partitionings
from touchline.operators.sieve import split_by_bloom_filter
from touchline.plans.load.jobs import refresh_after_stop
from touchline.plans.maintenance.jobs import merge_new_results


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    df = spark.range(10_000).selectExpr("int(nullif(id, 1)) AS id")
    candidates_df, unmatched_df = split_by_bloom_filter(df, spark.range(0, 20_000, 10))
    assert (
        set(collect_sorted_rows(candidates_df)) >= set(zip(range(0, 10_000, 10)))
        and candidates_df.count() < 1020
    )
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)


def test_merge_attaches_ratings_assigns_ids_and_partitions_new_matches_in_one_shuffle(
    spark, data, monkeypatch
):
    data_dir = data(
        stored_countries=[(1, "Alba"), (2, "Bravia")],
        stored_tournaments=[(1, "Friendly")],
        stored_matches=[make_match(1)],
        raw_results=[make_raw_result(1, "2011-01-01")],
    )
    plans = record_plans(monkeypatch)
    assert collect_sorted_rows(
        merge_new_results(spark, data_dir), "match_id", "action"
    ) == [(1, "kept"), (2, "inserted")]
    assert not any("numbered" in path for path, _ in plans)
    assert [
        len(get_shuffle_partitionings(plan))
        for path, plan in plans
        if "/matches/" in path
    ] == [0, 1]


def test_reload_copies_existing_matches_without_shuffle_and_shuffles_new_matches_once(
    spark, data, monkeypatch
):
    plans = record_plans(monkeypatch)
    totals_df = refresh_after_stop(
        spark,
        data(
            stored_matches=[make_match(1), make_match(2)],
            raw_results=[make_raw_result(1)],
        ),
    )
    assert ("matches", 1, 1) in collect_sorted_rows(totals_df)
    assert [
        len(get_shuffle_partitionings(plan))
        for path, plan in plans
        if "/matches/" in path
    ] == [0, 1]
