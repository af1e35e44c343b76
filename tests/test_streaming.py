"""Tests for streaming output between micro-batches and for recovery after restarts and failures."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    parse_iso_date,
    make_match,
    make_raw_rating,
    make_raw_result,
    collect_sorted_rows,
    write_table,
)
from tests.traffic import record_plans, get_shuffle_partitionings
from touchline.catalog import get_sql_definition
from touchline.runtime import compact_parquet_writer
from touchline.schemas import MATCHES, RAW_RATINGS, RAW_RESULTS
from touchline.sources.store import Store
from touchline.sources.tables import read_raw
from touchline.streaming import enrichment, jobs, reports, results
from touchline.streaming.inbox import backfill, read_parquet_stream
from touchline.streaming.sink import UpsertTable, write_batches


class FileStreamSource:
    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self.stream = read_parquet_stream(spark, str(folder), schema)
        self._files = (folder / f"{index}.parquet" for index in count())
        self._schema = schema

    def receive(self, *rows):
        write_table(next(self._files), self._schema, rows)


@pytest.fixture
def inbox(spark, tmp_path):
    folders = (tmp_path / f"inbox-{index}" for index in count())
    return lambda schema: FileStreamSource(spark, next(folders), schema)


def inject_publish_failure(monkeypatch, after_publishing):
    original_publish = Store.publish

    def fail_once(*args, **kwargs):
        monkeypatch.setattr(Store, "publish", original_publish)
        if after_publishing:
            original_publish(*args, **kwargs)
        raise OSError("crash made up for the test")

    monkeypatch.setattr(Store, "publish", fail_once)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_crash_recovery_writes_rows_exactly_once(
    spark, inbox, target, monkeypatch, after_publishing
):
    source = inbox(RAW_RESULTS.schema)
    source.receive(make_raw_result(1), make_raw_result(2, score="NA-NA"))
    inject_publish_failure(monkeypatch, after_publishing)
    with pytest.raises(StreamingQueryException):
        results.load_results(source.stream, target).awaitTermination()

    results.load_results(source.stream, target).awaitTermination()
    source.receive(make_raw_result(3))
    results.load_results(source.stream, target).awaitTermination()
    store = Store(spark, target)
    assert collect_sorted_rows(store.read(results.RESULTS), "src_seq") == [(1,), (3,)]
    assert collect_sorted_rows(store.read(results.QUARANTINE), "src_seq", "reason") == [
        (2, "missing")
    ]


def test_missing_checkpoint_raises_instead_of_skipping_batches(spark, inbox, target):
    Store(spark, target).publish({}, batch=5)
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        results.load_results(inbox(RAW_RESULTS.schema).stream, target)


def test_aggregation_state_survives_batch_replay(spark, inbox, target, monkeypatch):
    source = inbox(MATCHES.schema)
    source.receive(make_match(1, "1900-01-01", score=(2, 2)))
    inject_publish_failure(monkeypatch, after_publishing=True)
    with pytest.raises(StreamingQueryException):
        reports.track_yearly_trends(source.stream, target).awaitTermination()

    reports.track_yearly_trends(source.stream, target).awaitTermination()
    source.receive(make_match(2, "1900-06-01", score=(2, 0)))
    reports.track_yearly_trends(source.stream, target).awaitTermination()
    assert collect_sorted_rows(Store(spark, target).read(reports.YEARLY_TRENDS)) == [
        (1900, 2, 1, 3.0, 1.0, 0.5)
    ]


def test_out_of_order_rating_does_not_overwrite_newer_rating(spark, inbox, target):
    source = inbox(RAW_RATINGS.schema)
    events = [
        (5, "2010-01-01", 1500),
        (9, "2001-01-01", 1100),
        (4, "2010-01-01", 1400),
        (6, "2010-01-01", 0),
    ]
    snapshots = []
    for seq, rating_date, rating in events:
        source.receive(make_raw_rating(seq, rating_date, "Alba", rating))
        results.track_ratings(
            source.stream, target, state_partitions=2
        ).awaitTermination()
        snapshots += collect_sorted_rows(
            results.LATEST_RATINGS.read(Store(spark, target)), "rating", "observations"
        )
    assert snapshots == [(1500, 1), (1500, 2), (1500, 3), (0, 4)]


def test_running_query_deduplicates_matches_by_highest_sequence_number(
    spark, inbox, target
):
    source = inbox(RAW_RESULTS.schema)
    source.receive(make_raw_result(7, score="2-2"), make_raw_result(3, score="1-0"))
    query = results.track_scores(source.stream, target, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    latest_df = results.LATEST_SCORES.read(Store(spark, target))
    assert collect_sorted_rows(latest_df) == [
        (parse_iso_date("2010-06-11"), "Alba", "Bravia", 2, 2, "Friendly", 7, 2)
    ]


def test_match_is_emitted_immediately_and_updated_only_when_late_rating_changes_it(
    spark, inbox, target
):
    results_source = inbox(RAW_RESULTS.schema)
    ratings_source = inbox(RAW_RATINGS.schema)

    def enrich_and_collect():
        enrichment.enrich_matches(
            results_source.stream, ratings_source.stream, target
        ).awaitTermination()
        enriched_df = enrichment.ENRICHED_MATCHES.read(Store(spark, target))
        return collect_sorted_rows(
            enriched_df, "home_team_rating", "away_team_rating", "revision"
        )

    results_source.receive(make_raw_result(1, "2010-06-11"))
    ratings_source.receive(make_raw_rating(1, "2009-01-01", "Alba", 1500))
    assert enrich_and_collect() == [(1500, None, 1)]
    ratings_source.receive(
        make_raw_rating(2, "2008-01-01", "Alba", 1400),
        make_raw_rating(3, "2010-06-12", "Bravia", 1700),
    )
    assert enrich_and_collect() == [(1500, None, 1)]
    ratings_source.receive(make_raw_rating(4, "2010-06-11", "Bravia", 1650))
    assert enrich_and_collect() == [(1500, 1650, 2)]


def test_late_rating_reads_only_affected_year_partitions(spark, inbox, target):
    results_source = inbox(RAW_RESULTS.schema)
    ratings_source = inbox(RAW_RATINGS.schema)
    match_dates = [
        "1940-01-01",
        "1950-01-01",
        "1951-01-01",
        "1952-02-01",
        "1952-12-01",
        "2010-01-01",
    ]
    results_source.receive(
        *(
            make_raw_result(seq, match_date)
            for seq, match_date in enumerate(match_dates)
        )
    )
    initial_ratings = [
        ("1930-01-01", "Alba", 1300),
        ("1930-01-01", "Bravia", 900),
        ("1952-06-01", "Alba", 1520),
    ]
    ratings_source.receive(
        *(make_raw_rating(seq, *rating) for seq, rating in enumerate(initial_ratings))
    )
    enrichment.enrich_matches(
        results_source.stream, ratings_source.stream, target
    ).awaitTermination()
    # Corrupt the partitions that should be pruned, so the test fails if they are read.
    pruned_files = [
        file
        for year in (1930, 1940, 2010)
        for file in Path(target).glob(f"*/*/*={year}/*.parquet")
    ]
    for file in pruned_files:
        file.write_bytes(b"unreadable")

    ratings_source.receive(make_raw_rating(9, "1950-06-01", "Alba", 1500))
    enrichment.enrich_matches(
        results_source.stream, ratings_source.stream, target
    ).awaitTermination()
    affected_df = (
        Store(spark, target)
        .tables[enrichment.ENRICHED_MATCHES.name]
        .of_years(range(1950, 1953))
        .read(spark)
    )
    actual = collect_sorted_rows(
        affected_df, "src_seq", "home_team_rating", "away_team_rating", "revision"
    )
    assert actual == [
        (1, 1300, 900, 1),
        (2, 1500, 900, 2),
        (3, 1500, 900, 2),
        (4, 1520, 900, 1),
    ]
    assert len(pruned_files) == 3


def test_compacts_only_year_partitions_over_folder_limit(spark, target):
    table = UpsertTable("counts", ["day"], {"n": "sum(n)"}, date="day", max_folders=2)
    store = Store(spark, target)
    for year in (1990, 1990, 2020, 2020, 2020):
        store.publish(
            table.upsert(
                store, spark.sql(f"SELECT make_date({year}, 1, 1) AS day, 1L AS n")
            )
        )
    assert [
        len(store.tables["counts"].of_years({year}).folders) for year in (1990, 2020)
    ] == [2, 1]
    assert collect_sorted_rows(Store(spark, target).read("counts"), "n") == [(2,), (3,)]


def test_compaction_limits_folder_count_without_rewriting_large_base_folder(
    spark, target
):
    table = UpsertTable("counts", ["id"], {"n": "sum(n)"}, max_folders=3)
    store = Store(spark, target)
    store.publish(table.upsert(store, spark.range(50_000).selectExpr("id", "1L AS n")))
    base_folder = store.tables["counts"].folders[0]
    for _ in range(6):
        store.publish(table.upsert(store, spark.range(1).selectExpr("id", "1L AS n")))
        assert len(store.tables["counts"].folders) <= 3
    assert store.tables["counts"].folders[0] == base_folder
    assert collect_sorted_rows(table.read(store).groupBy("n").count()) == [
        (1, 49_999),
        (7, 1),
    ]


@pytest.mark.parametrize(
    ("start", "layouts", "table", "definition"),
    [
        (
            results.track_scores,
            [RAW_RESULTS],
            results.LATEST_SCORES,
            "stream_latest_scores",
        ),
        (
            results.track_ratings,
            [RAW_RATINGS],
            results.LATEST_RATINGS,
            "stream_latest_ratings",
        ),
        (
            enrichment.enrich_matches,
            [RAW_RESULTS, RAW_RATINGS],
            enrichment.ENRICHED_MATCHES,
            "stream_attach_ratings",
        ),
    ],
)
def test_arrival_order_does_not_change_the_result(
    spark, awkward_dir, start, layouts, table, definition
):
    reordered_dfs = [
        read_raw(spark, awkward_dir, layout).selectExpr("hash(src_seq) AS arrival", "*")
        for layout in layouts
    ]
    store = backfill(start, *reordered_dfs, batches=4)
    assert_matches_sql(
        table.read(store).drop("revision"), get_sql_definition(definition), awkward_dir
    )


def test_backfill_is_idempotent(spark, awkward_dir, target):
    first_run_rows = collect_sorted_rows(
        jobs.stream_latest_scores(spark, awkward_dir, target)
    )
    assert (
        collect_sorted_rows(jobs.stream_latest_scores(spark, awkward_dir, target))
        == first_run_rows
    )
    assert Store(spark, target).last_batch == 2


def test_backfill_resumed_after_source_append_processes_rows_exactly_once(
    spark, data, target, monkeypatch
):
    def write_raw_results(*sequence_numbers):
        return data(
            raw_results=[
                make_raw_result(seq, score=f"{seq}-0") for seq in sequence_numbers
            ]
        )

    inject_publish_failure(monkeypatch, after_publishing=True)
    with pytest.raises(StreamingQueryException):
        jobs.stream_latest_scores(spark, write_raw_results(*range(1, 7)), target)
    jobs.stream_latest_scores(spark, write_raw_results(*range(1, 13)), target)
    assert collect_sorted_rows(
        Store(spark, target).read("latest_scores"), "home_team_score", "deliveries"
    ) == [(12, 12)]
    with pytest.raises(ValueError, match="new target"):
        jobs.stream_latest_scores(spark, write_raw_results(*range(13)), target)


def test_adaptive_execution_is_enabled_inside_micro_batches(inbox, target):
    aqe_settings = []

    def record_aqe_setting(store, batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )
        return {}

    source = inbox(RAW_RESULTS.schema)
    source.receive(make_raw_result(1))
    write_batches(source.stream, target, record_aqe_setting).awaitTermination()
    assert aqe_settings == ["true"]


def test_micro_batch_enriches_and_partitions_matches_in_one_shuffle(
    spark, inbox, target, monkeypatch
):
    results_source = inbox(RAW_RESULTS.schema)
    ratings_source = inbox(RAW_RATINGS.schema)
    results_source.receive(make_raw_result(1))
    ratings_source.receive(make_raw_rating(1, "2009-01-01", "Alba", 1500))
    plans = record_plans(monkeypatch)
    enrichment.enrich_matches(
        results_source.stream, ratings_source.stream, target
    ).awaitTermination()
    assert [
        len(get_shuffle_partitionings(plan))
        for path, plan in plans
        if "/enriched_matches/" in path
    ] == [1]


def test_compact_writer_reduces_file_size_for_high_cardinality_strings(spark, tmp_path):
    df = spark.range(1_000_000, numPartitions=1).selectExpr(
        "hex(xxhash64(pmod(hash(id), 150000))) AS team"
    )
    df.write.parquet(f"{tmp_path}/plain")
    compact_parquet_writer(df).parquet(f"{tmp_path}/compact")
    [plain_file], [compact_file] = (
        tmp_path.glob(f"{name}/*.parquet") for name in ("plain", "compact")
    )
    assert compact_file.stat().st_size < plain_file.stat().st_size / 3


def test_stateful_stream_starts_from_session_with_application_level_config(
    spark, tmp_path, target
):
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path / "shared")
    )
    source = FileStreamSource(session, tmp_path / "ratings", RAW_RATINGS.schema)
    source.receive(make_raw_rating(1, "2009-01-01", "Alba", 1500))
    write_batches(
        source.stream, target, lambda store, batch_df: {}, state_partitions=1
    ).awaitTermination()
    assert Store(spark, target).last_batch == 0
