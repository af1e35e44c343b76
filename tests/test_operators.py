"""Compare the generic operators with brute-force results on random data with one hot key."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.brute_force import edit_distance
from tests.support import assert_same_rows, parse_iso_date, collect_sorted_rows
from touchline.operators import components
from touchline.operators.asof import PERIOD_DAYS, asof_join, build_asof_history
from touchline.operators.components import connected_components
from touchline.operators.fixed_point import NotConverged, solve_fixed_point
from touchline.operators.intervals import max_active_value
from touchline.operators.joins import apply_updates
from touchline.operators.ranking import histogram_median, rank_descending
from touchline.operators.sequences import longest_runs, trailing_sums
from touchline.operators.similarity import edit_distance_join
from touchline.runtime import session_settings


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Disable AQE coalescing, which would merge these small shuffles into one partition and hide partitioning bugs."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.mark.parametrize("same_day", [True, False])
def test_asof_join_returns_latest_observation(spark, rng, same_day):
    period_starts = [
        parse_iso_date("1970-01-01") + timedelta(n * PERIOD_DAYS)
        for n in (-40, -36, -1, 0, 9, 23, 30)
    ]
    boundary_dates = [
        start + timedelta(offset) for start in period_starts for offset in (-1, 0, 1)
    ]
    days = [parse_iso_date("0001-01-01"), *boundary_dates, parse_iso_date("9999-12-31")]
    observations = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.choice(days[2:]),
            n,
            rng.choice([None, n]),
        )
        for n in range(40)
    ]
    probes = [
        (key, asof_date)
        for key in ("a", "a", "b", "c", None)
        for asof_date in (*days, None)
    ]

    def lookup_asof(key, asof_date):
        key_history = [
            row[1:] for row in observations if key and asof_date and row[0] == key
        ]
        candidates = [
            row
            for row in key_history
            if row[0] < asof_date or (same_day and row[0] == asof_date)
        ]
        effective_date, _, value = max(candidates, default=(None, None, None))
        return key, asof_date, effective_date, value

    history = build_asof_history(
        spark.createDataFrame(observations, "k string, d date, n int, v int"),
        "k",
        "d",
        "n",
        ["v"],
    )
    probe_df = spark.createDataFrame(probes, "k string, d date")
    joined = asof_join(
        probe_df, history, "k", "d", {"since": "d", "value": "v"}, same_day
    )
    assert_same_rows(joined.collect(), [lookup_asof(*probe) for probe in probes])


@pytest.fixture
def sequences(spark, rng):
    keys = [rng.choice([1, 1, 1, 2, 2, rng.randrange(3, 30)]) for _ in range(400)]
    rows = [(key, rng.randrange(5), n, rng.randrange(6)) for n, key in enumerate(keys)]
    rows += [(40, 0, n, 1) for n in range(45)] + [(41, 0, n, 0) for n in range(45)]
    key_groups = [
        list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])
    ]
    return spark.createDataFrame(rows, "k int, d int, n int, v int"), key_groups


@pytest.mark.parametrize("block_rows", [3, 16, 1000])
def test_trailing_sums_do_not_depend_on_the_block_size(sequences, block_rows):
    df, key_groups = sequences
    actual = trailing_sums(df, "k", ["d", "n"], 10, {"total": F.col("v")}, block_rows)
    expected = [
        (*row, sum(r[3] for r in rows[max(i - 10, 0) : i]))
        for rows in key_groups
        for i, row in enumerate(rows)
    ]
    assert collect_sorted_rows(actual, "k", "d", "n", "v", "total") == expected


@pytest.mark.parametrize("block_rows", [3, 40, 1000])
def test_longest_runs_do_not_depend_on_the_block_size(sequences, block_rows):
    df, key_groups = sequences
    expected = []
    for rows in key_groups:
        if runs := [
            list(run)
            for is_positive, run in groupby(rows, key=lambda row: row[3] > 0)
            if is_positive
        ]:
            longest = max(runs, key=len)
            keys, days, _, values = zip(*longest)
            expected.append(
                (
                    keys[0],
                    len(longest),
                    sum(values),
                    days[0],
                    days[-1],
                    longest[-1] == rows[-1],
                )
            )
    actual = longest_runs(
        df, "k", ["d", "n"], F.col("v") > 0, {"total": F.col("v")}, block_rows
    )
    assert (
        collect_sorted_rows(actual, "k", "length", "total", "first", "last", "is_open")
        == expected
    )


@pytest.mark.parametrize("days", [1, 64, 65, 700])
def test_max_active_value_uses_intervals_containing_each_date(spark, rng, days):
    starts = [
        parse_iso_date("1969-12-01") + timedelta(offset)
        for offset in (0, days - 1, *rng.choices(range(days), k=80))
    ]
    intervals = [
        (start, start + timedelta(rng.choice([1, 2, 7, 64, 3000])), rng.randrange(1000))
        for start in starts
    ]
    intervals.append((starts[2], None, 500))
    actual = max_active_value(
        spark.createDataFrame(intervals, "s date, e date, v int"), "s", "e", "v"
    )
    expected = {
        (day, max(v for s, e, v in intervals if s <= day and (e is None or day < e)))
        for day in starts
    }
    assert collect_sorted_rows(actual) == sorted(expected)


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_edit_distance_join_returns_each_pair_within_limit_once(spark, rng, limit):
    left, right = (
        [
            "".join(rng.choices("aAbÉé \U00020bb7", k=rng.randrange(7)))
            for _ in range(120)
        ]
        for _ in range(2)
    )
    dfs = [
        spark.createDataFrame(zip(names), f"{side} string")
        for side, names in (("l", left), ("r", right))
    ]
    distances = {
        (left_name, right_name, edit_distance(left_name.lower(), right_name.lower()))
        for left_name in left
        for right_name in right
    }
    assert collect_sorted_rows(edit_distance_join(*dfs, "l", "r", limit)) == sorted(
        row for row in distances if row[2] <= limit
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(1000)]
        + [(2000, n) for n in range(2001, 2300)]
        + [(-1, -1)]
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    component_stats = (
        actual.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(component_stats) == [
        (-1, -1, 1),
        (0, 1000, 1001),
        (2000, 2299, 300),
    ]


def test_fixed_point_converges_in_few_passes_for_slow_contraction(spark):
    initial = spark.range(3).selectExpr("id AS node", "0D AS value")
    solution = solve_fixed_point(
        initial,
        lambda df: df.selectExpr("node", "0.999 * value + node AS value"),
        max_passes=10,
    )
    assert_same_rows(
        solution.collect(), [(0, 0.0), (1, 1000.0), (2, 2000.0)], tolerance=1e-5
    )


def test_fixed_point_raises_if_not_converged_within_max_passes(spark):
    initial = spark.range(3).selectExpr("id AS node", "0D AS value")
    with pytest.raises(NotConverged):
        solve_fixed_point(
            initial,
            lambda df: df.selectExpr("node", "cos(value) AS value"),
            max_passes=2,
        )


def test_updates_can_set_a_value_to_null(spark):
    table = spark.createDataFrame(
        [(1, 10, "a"), (2, 20, "b"), (3, None, "c")], "id int, v int, w string"
    )
    updates = spark.createDataFrame([(1, None), (3, 30), (4, 40)], "id int, v int")
    assert collect_sorted_rows(apply_updates(table, updates, "id")) == [
        (1, None, "a"),
        (2, 20, "b"),
        (3, 30, "c"),
    ]


def test_ties_share_a_rank_and_leave_a_gap(spark):
    ranked = rank_descending(
        spark.createDataFrame(zip([5, 9, 9, 7]), "v int"), "v", "rank"
    )
    assert collect_sorted_rows(ranked) == [(5, 4), (7, 3), (9, 1), (9, 1)]


def test_histogram_median_averages_middle_values_for_even_count(spark):
    histogram = spark.createDataFrame(
        [(100, 3), (151, 2), (400, 1), (None, 9)], "gap int, n bigint"
    )
    assert collect_sorted_rows(histogram.agg(histogram_median("gap", "n"))) == [
        (125.5,)
    ]


def test_connected_components_takes_one_pass_for_stars_centered_on_min_node(
    spark, monkeypatch
):
    materialized_names = []
    original_materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df, name: materialized_names.append(name)
        or original_materialize(df, name),
    )
    actual = connected_components(
        spark.range(3, 3000).selectExpr("id", "id % 3 AS least"), "id", "least"
    )
    assert dict(actual.collect()) == {node: node % 3 for node in range(3000)}
    assert materialized_names.count("merges") == 1
