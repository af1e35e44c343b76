"""Tests for the full warehouse load: inputs, quarantined rows and failure handling."""

import csv

import pytest

from tests.support import (
    parse_iso_date,
    make_raw_rating,
    make_raw_result,
    collect_sorted_rows,
    read_table_rows,
)
from touchline.plans.load import jobs
from touchline.plans.quality.jobs import rejected_rows
from touchline.plans.reports.jobs import match_details
from touchline.schemas import RAW_RATINGS, RAW_RESULTS, WAREHOUSE_TABLES
from touchline.sources.store import Store
from touchline.sources.tables import open_warehouse


def read_warehouse_tables(spark, warehouse_dir):
    warehouse = open_warehouse(spark, warehouse_dir)
    return {
        spec.name: collect_sorted_rows(warehouse.table(spec))
        for spec in WAREHOUSE_TABLES
    }


@pytest.fixture
def delivery(data):
    return data(
        raw_results=[
            make_raw_result(
                1, "2000-02-01", "West\xa0Germany", "draw", "9-10", host="Host Only"
            ),
            make_raw_result(2, "1/10/2000", "Germany", "Alba", "1-1", "Cup"),
            make_raw_result(3, "2000-01-09", "Germany", "Alba", "2-0"),
            make_raw_result(4, "2000-01-09", "Unplayed", "Alba", "NA-NA", "Future Cup"),
        ],
        raw_ratings=[
            make_raw_rating(1, "2000-02-01", "Germany", 1600),
            make_raw_rating(2, "2000-01-10", "Germany", 1500),
            make_raw_rating(5, "2000-01-10", "West Germany", 1510.9),
            make_raw_rating(6, "someday", "Alba", 1400),
        ],
    )


def test_load_writes_warehouse_and_quarantine_tables(spark, delivery, target):
    jobs.load_warehouse(spark, delivery, target)
    assert read_warehouse_tables(spark, target) == {
        "countries": [(1, "Alba"), (2, "Germany"), (3, "Host Only"), (4, "draw")],
        "tournaments": [(1, "Cup"), (2, "Friendly")],
        "matches": [
            (1, parse_iso_date("2000-01-09"), 2, 1, 2, 0, 2, 1, 2, None, None),
            (2, parse_iso_date("2000-01-10"), 2, 1, 1, 1, 1, 1, None, 1510, None),
            (3, parse_iso_date("2000-02-01"), 2, 4, 9, 10, 2, 3, 4, 1600, None),
        ],
        "ratings": [
            (1, 1600, 2, parse_iso_date("2000-02-01")),
            (2, 1500, 2, parse_iso_date("2000-01-10")),
            (3, 1510, 2, parse_iso_date("2000-01-10")),
        ],
    }
    store = Store(spark, target)
    assert collect_sorted_rows(
        store.read("rejected_results"), "src_seq", "tournament", "reason"
    ) == [(4, "Future Cup", "missing")]
    assert collect_sorted_rows(
        store.read("rejected_ratings"), "src_seq", "team", "reason"
    ) == [(6, "Alba", "bad_date")]
    assert match_details(spark, target).count() == 3


def test_load_is_idempotent(spark, awkward_dir, target):
    jobs.load_warehouse(spark, awkward_dir, target)
    initial_tables = read_warehouse_tables(spark, target)
    jobs.load_warehouse(spark, awkward_dir, target)
    assert read_warehouse_tables(spark, target) == initial_tables


def test_rebuilding_dimension_overwrites_existing_table(
    spark, small_dir, delivery, target
):
    jobs.build_tournaments(spark, small_dir, target)
    assert collect_sorted_rows(jobs.build_tournaments(spark, delivery, target)) == [
        (1, "Cup"),
        (2, "Friendly"),
    ]


def test_every_raw_row_is_either_valid_or_quarantined_unchanged(
    spark, awkward_dir, target
):
    rejected_rows(spark, awkward_dir, target)
    for layout, clean_job in (
        (RAW_RESULTS, jobs.clean_results),
        (RAW_RATINGS, jobs.clean_ratings),
    ):
        valid_seqs = {row.src_seq for row in clean_job(spark, awkward_dir).collect()}
        raw_rows = read_table_rows(awkward_dir, f"raw_{layout.source}")
        quarantined_rows = collect_sorted_rows(
            Store(spark, target).read(f"rejected_{layout.source}"),
            "src_seq",
            *layout.columns,
        )
        assert valid_seqs and quarantined_rows
        assert quarantined_rows == sorted(
            tuple(row.values()) for row in raw_rows if row["src_seq"] not in valid_seqs
        )
