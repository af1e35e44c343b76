"""Check that approximate reports match exact results within their documented error bounds."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import parse_iso_date, make_match, read_table_rows
from touchline.plans.sketches import jobs
from touchline.plans.sketches.estimates import frequent_pairings
from touchline.sources.tables import open_warehouse


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_matches_with_tournament(data_dir):
    names = {
        row["tournament_id"]: row["tournament_name"]
        for row in read_table_rows(data_dir, "stored_tournaments")
    }
    matches = read_table_rows(data_dir, "stored_matches")
    return [
        (names[m["tournament_id"]], m) for m in matches if m["tournament_id"] in names
    ]


def pairing(m):
    return tuple(sorted((m["home_team_id"], m["away_team_id"])))


def test_gap_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    gaps = defaultdict(list)
    for name, m in read_matches_with_tournament(data_dir):
        ratings = m["home_team_rating"], m["away_team_rating"]
        if None not in ratings and parse_iso_date("2000-01-01") <= m[
            "match_date"
        ] <= parse_iso_date("2026-02-28"):
            gaps[name].append(abs(ratings[0] - ratings[1]))

    actual = jobs.approx_gap_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in actual} == {
        name: len(values) for name, values in gaps.items()
    }
    for name, count, *estimates in actual:
        values, rank_tolerance = sorted(gaps[name]), 0.01 * count + 1
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates, strict=True):
            min_rank = values.index(estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_gap_quantiles_do_not_overflow_int32(spark, data):
    source = data(
        stored_tournaments=[(1, "Cup")],
        stored_matches=[make_match(1, ratings=(2**31 - 1, -(2**31)))],
    )
    assert jobs.approx_gap_quantiles(spark, source).collect() == [
        ("Cup", 1, *[2**32 - 1] * 4)
    ]


def test_tournament_reach_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for name, m in read_matches_with_tournament(data_dir):
        for decade in (f"{m['match_date'].year // 10 * 10}s", "All"):
            groups[name, decade].append(pairing(m))

    actual = {
        row[:2]: row[2:]
        for row in jobs.approx_tournament_reach(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for group, pairs in groups.items():
        assert actual[group][0] == len(pairs)
        exact_counts = len({team for pair in pairs for team in pair}), len(set(pairs))
        assert actual[group][1:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def assert_frequent_pairs(actual, data_dir, one_in):
    exact_counts = Counter(
        (a, b)
        for a, b in map(pairing, read_table_rows(data_dir, "stored_matches"))
        if a != b
    )
    threshold = exact_counts.total() / one_in
    estimates = {row[:2]: row[2] for row in actual.collect()}
    assert (
        estimates
        and {pair for pair, count in exact_counts.items() if count > threshold}
        <= estimates.keys()
    )
    assert all(
        exact_counts[pair] >= threshold / 2
        and abs(count - exact_counts[pair]) <= threshold / 2
        for pair, count in estimates.items()
    )


def test_top_rivalries_include_all_frequent_pairs(spark, data_dir):
    assert_frequent_pairs(
        jobs.approx_top_rivalries(spark, data_dir), data_dir, one_in=10_000
    )


def test_frequent_pairs_are_found_when_cardinality_exceeds_sketch_capacity(spark, data):
    rng = random.Random(5)
    pairs = [(-n, 0) for n in range(1, 30) for _ in range(n * 60)] + [
        rng.sample(range(1000), 2) for _ in range(60_000)
    ]
    rng.shuffle(pairs)
    source = data(
        stored_matches=[make_match(n, teams=pair) for n, pair in enumerate(pairs)]
    )
    matches = open_warehouse(spark, source).matches.repartition(3)
    assert_frequent_pairs(frequent_pairings(matches, one_in=80), source, one_in=80)
