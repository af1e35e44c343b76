"""Tests for merging teams and replaying quarantined rows, with hand-computed expected results."""

import pytest

from tests.support import (
    parse_iso_date,
    make_match,
    make_raw_rating,
    make_raw_result,
    collect_sorted_rows,
)
from touchline.plans.load.jobs import clean_results
from touchline.plans.maintenance.fold_teams import resolve_target_ids
from touchline.plans.maintenance.jobs import merge_teams, replay_rejected_rows
from touchline.schemas import COUNTRIES
from touchline.sources.store import Store

COUNTRY_ROWS = [
    (1, "Alba"),
    (2, "Bravia"),
    (3, "Old Alba"),
    (4, "Old Alba"),
    (5, "Alba"),
]


def test_merge_teams_rekeys_facts_and_recomputes_target_ratings_from_combined_history(
    spark, data, target
):
    rating_date = parse_iso_date("2010-01-01")
    source_dir = data(
        stored_countries=COUNTRY_ROWS,
        stored_ratings=[
            (1, 1500, 1, rating_date),
            (2, 1600, 3, rating_date),
            (3, 1700, 2, rating_date),
        ],
        stored_matches=[
            make_match(1, teams=(3, 2), ratings=(7, 8), host=4),
            make_match(2, teams=(1, 4), ratings=(7, 8)),
            make_match(3, "2009-01-01", ratings=(7, 8)),
            make_match(4, ratings=(1600, None)),
            make_match(5, "2015-01-01", teams=(5, 2), ratings=(7, 8)),
        ],
    )
    name_mapping = {"Old Alba": "Alba", "Bravia": "Nowhere"}
    assert collect_sorted_rows(
        merge_teams(spark, source_dir, target, name_mapping)
    ) == [
        (*make_match(1, ratings=(1600, 8), host=1), True),
        (*make_match(2, teams=(1, 1), ratings=(1600, 1600)), True),
        (*make_match(3, "2009-01-01", ratings=(None, 8)), True),
        (*make_match(4, ratings=(1600, None)), False),
        (*make_match(5, "2015-01-01", teams=(5, 2), ratings=(7, 8)), False),
    ]
    store = Store(spark, target)
    assert collect_sorted_rows(store.read("countries")) == [
        (1, "Alba"),
        (2, "Bravia"),
        (5, "Alba"),
    ]
    assert collect_sorted_rows(store.read("ratings"), "rating_id", "country_id") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert [
        path[-4:] for path in store.tables["matches"].folders if "/000001-" in path
    ] == ["2015"]

    assert (
        collect_sorted_rows(
            merge_teams(spark, source_dir, target, name_mapping), "changed"
        )
        == [(False,)] * 5
    )
    assert Store(spark, target).version == store.version


def test_chained_mappings_resolve_to_last_stored_name_and_cycles_are_rejected(spark):
    countries_df = spark.createDataFrame(COUNTRY_ROWS, COUNTRIES.schema)
    chained_mapping = {"Old Alba": "Alba", "Alba": "Bravia", "Bravia": "Nowhere"}
    assert resolve_target_ids(countries_df, chained_mapping) == {
        "Old Alba": 2,
        "Alba": 2,
    }
    assert resolve_target_ids(countries_df, {}) == {}
    with pytest.raises(ValueError, match="circle"):
        resolve_target_ids(countries_df, {"Alba": "Bravia", "Bravia": "Alba"})


def test_replay_recovers_parseable_rows_exactly_once(spark, data, target):
    parseable_dates = {
        "2010-06-11 23:59:59": "2010-06-11",
        "7/8/94": "1994-07-08",
        " 13/8/26 ": "2026-08-13",
        "1/1/27": "1927-01-01",
        "2/29/00": "2000-02-29",
    }
    invalid_dates = [
        "2010-06-11 24:00:00",
        "2010-06-11  00:00:00",
        "2003-02-29 00:00:00",
        "2/29/99",
        "7/8/994",
    ]
    results = [
        make_raw_result(seq, raw_date)
        for seq, raw_date in enumerate([*parseable_dates, *invalid_dates, "2010-06-11"])
    ]
    ratings = [
        make_raw_rating(1, "7/8/94", "Czechia", 1500),
        make_raw_rating(2, "7/8/94", "Alba", "high"),
    ]
    source_dir = data(raw_results=results, raw_ratings=ratings)
    expected = [
        ("ratings", 1, parse_iso_date("1994-07-08"), "recovered"),
        ("ratings", 2, parse_iso_date("1994-07-08"), "rejected"),
        *(
            ("results", seq, parse_iso_date(iso_date), "recovered")
            for seq, iso_date in enumerate(parseable_dates.values())
        ),
        *(("results", seq, None, "rejected") for seq in range(5, 10)),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(replay_rejected_rows(spark, source_dir, target))
            == expected
        )
        store = Store(spark, target)
        assert (
            store.read("clean_results").dtypes
            == clean_results(spark, source_dir).dtypes
        )
        assert collect_sorted_rows(store.read("clean_results"), "src_seq") == [
            (seq,) for seq in (0, 1, 2, 3, 4, 10)
        ]
        assert collect_sorted_rows(store.read("clean_ratings")) == [
            (1, parse_iso_date("1994-07-08"), "Czech Republic", 1500)
        ]
        assert collect_sorted_rows(
            store.read("quarantined_ratings"), "src_seq", "reason"
        ) == [(2, "bad_number")]
