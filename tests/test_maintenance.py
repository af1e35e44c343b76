"""Tests for the target table contents and idempotency of append, merge and restatement jobs."""

from pathlib import Path

import pytest

from tests.support import (
    parse_iso_date,
    make_match,
    make_raw_rating,
    make_raw_result,
    collect_sorted_rows,
    write_table,
)
from touchline.plans.maintenance import jobs
from touchline.plans.reports.jobs import rated_matches
from touchline.schemas import MATCHES, WAREHOUSE_TABLES
from touchline.sources.store import Store, get_folder_years
from touchline.sources.tables import open_warehouse, open_working_copy

DIMENSIONS = {
    "stored_countries": [(1, "Alba"), (2, "Bravia"), (7, "Bravia")],
    "stored_tournaments": [(1, "Friendly")],
}


def test_append_writes_accepted_rows_and_quarantines_rejected_rows(
    spark, awkward_dir, target
):
    statuses = jobs.append_matches(spark, awkward_dir, target)
    appended = statuses.filter("status = 'appended'").select(*MATCHES.columns)
    store = Store(spark, target)
    assert statuses.select("status").distinct().count() == 5
    assert collect_sorted_rows(store.read("matches")) == collect_sorted_rows(
        open_warehouse(spark, awkward_dir).matches.union(appended)
    )
    assert collect_sorted_rows(store.read("refused_matches")) == collect_sorted_rows(
        statuses.filter("status <> 'appended'")
    )


def test_merge_assigns_winners_ratings_and_new_dimension_ids(spark, data, target):
    source = data(
        **DIMENSIONS,
        stored_matches=[
            make_match(4, teams=(1, 7), ratings=(1111, 2222)),
            make_match(9, "2001-01-01"),
        ],
        stored_ratings=[
            (1, 1500, 1, parse_iso_date("2010-06-11")),
            (2, 1600, 1, parse_iso_date("2010-06-12")),
        ],
        raw_results=[
            make_raw_result(1, score="5-0"),
            make_raw_result(2, score="0-3", tournament="Cup"),
            make_raw_result(
                3,
                home="Corva",
                away="Alba",
                score="2-1",
                tournament="Cup",
                host="Corva",
            ),
        ],
    )
    actions = jobs.merge_new_results(spark, source, target)

    assert collect_sorted_rows(actions, "match_id", "action") == [
        (4, "updated"),
        (9, "kept"),
        (10, "inserted"),
    ]
    merged = open_warehouse(spark, target)
    assert collect_sorted_rows(merged.countries) == [
        *DIMENSIONS["stored_countries"],
        (8, "Corva"),
    ]
    assert collect_sorted_rows(merged.tournaments) == [(1, "Friendly"), (2, "Cup")]
    assert collect_sorted_rows(merged.matches) == [
        make_match(4, teams=(1, 7), score=(0, 3), ratings=(1111, 2222)),
        make_match(9, "2001-01-01"),
        make_match(
            10, teams=(8, 1), score=(2, 1), ratings=(None, 1500), tournament=2, host=8
        ),
    ]


def test_merge_does_not_read_or_rewrite_unaffected_year_partitions(spark, data, target):
    matches = [
        make_match(1, "1990-01-01"),
        make_match(2),
        make_match(3, "2010-07-01"),
        make_match(4, "2020-01-01"),
    ]
    stored_tables = {
        "stored_matches": matches,
        "stored_ratings": [(1, 1500, 1, parse_iso_date("2010-01-01"))],
    }
    source = data(
        **DIMENSIONS, **stored_tables, raw_results=[make_raw_result(1, score="0-3")]
    )
    unaffected_folders = (
        open_working_copy(spark, source, target)
        .tables["matches"]
        .of_years({1990, 2020})
        .folders
    )
    # Corrupt the unaffected partitions so that any attempt to read them fails.
    for file in (
        file
        for folder in unaffected_folders
        for file in Path(folder.removeprefix("file:")).glob("*.parquet")
    ):
        file.write_bytes(b"unreadable")

    jobs.merge_new_results(spark, source, target)
    merged_table = Store(spark, target).tables["matches"]
    assert (
        len(unaffected_folders) == 2
        and merged_table.of_years({1990, 2020}).folders == unaffected_folders
    )
    assert collect_sorted_rows(merged_table.of_years({2010}).read(spark)) == [
        make_match(2, score=(0, 3)),
        matches[2],
    ]
    assert [
        get_folder_years(folder) for folder in Store(spark, target).superseded_folders()
    ] == [range(2010, 2011)]


def test_report_prunes_partitions_outside_date_window(spark, data, target):
    open_working_copy(
        spark,
        data(
            **DIMENSIONS,
            stored_matches=[make_match(y, f"{y}-01-01") for y in (1999, 2000, 2027)],
        ),
        target,
    )
    files = [
        file
        for file in rated_matches(spark, target).inputFiles()
        if "/matches/" in file
    ]
    assert [get_folder_years(file.rpartition("/")[0]) for file in files] == [
        range(2000, 2001)
    ]


def test_target_is_isolated_from_later_source_changes(spark, data, target):
    source = data(
        **DIMENSIONS,
        stored_matches=[make_match(1), make_match(2)],
        staged_matches=[make_match(3)],
    )
    jobs.append_matches(spark, source, target)
    write_table(
        Path(source) / "stored_matches.parquet", MATCHES.schema, [make_match(9)]
    )
    assert collect_sorted_rows(open_warehouse(spark, target).matches) == [
        make_match(1),
        make_match(2),
        make_match(3),
    ]


def test_new_dimension_ids_do_not_collide_with_orphaned_foreign_keys(spark, data):
    source = data(
        **DIMENSIONS,
        stored_matches=[make_match(1, teams=(8, 1))],
        stored_ratings=[(1, 1500, 8, parse_iso_date("2010-06-11"))],
        raw_results=[make_raw_result(1, home="Corva", away="Alba")],
        raw_ratings=[make_raw_rating(1, "2010-06-11", "Corva", 1400)],
    )
    expected = [(None, "kept"), ("Corva", "inserted")]
    assert (
        collect_sorted_rows(
            jobs.merge_new_results(spark, source), "home_team", "action"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            jobs.merge_new_ratings(spark, source), "country_name", "action"
        )
        == expected
    )


def test_restatement_updates_only_rating_columns(spark, data, target):
    source = data(
        stored_matches=[
            make_match(1, ratings=(1400, 1300), host=2),
            make_match(2, "2001-01-01"),
        ],
        stored_ratings=[
            (1, 1400, 1, parse_iso_date("2010-06-11")),
            (2, 0, 1, parse_iso_date("2010-06-11")),
        ],
    )
    assert collect_sorted_rows(jobs.restate_match_ratings(spark, source, target)) == [
        (1, parse_iso_date("2010-06-11"), 1400, 0, 1300, None)
    ]
    corrected = open_warehouse(spark, target).matches
    assert collect_sorted_rows(corrected) == [
        make_match(1, ratings=(0, None), host=2),
        make_match(2, "2001-01-01"),
    ]


@pytest.mark.parametrize(
    ("job", "is_change"),
    [
        (jobs.append_matches, "status = 'appended'"),
        (jobs.extend_dimensions, "is_new"),
        (jobs.merge_new_results, "action <> 'kept'"),
        (jobs.merge_new_ratings, "action <> 'kept'"),
        (jobs.restate_match_ratings, "true"),
    ],
)
def test_maintenance_jobs_are_idempotent(spark, awkward_dir, target, job, is_change):
    def snapshot_tables():
        return [
            collect_sorted_rows(open_warehouse(spark, target).table(spec))
            for spec in WAREHOUSE_TABLES
        ]

    assert not job(spark, awkward_dir, target).filter(is_change).isEmpty()
    first_snapshot = snapshot_tables()
    assert job(spark, awkward_dir, target).filter(is_change).isEmpty()
    assert snapshot_tables() == first_snapshot
