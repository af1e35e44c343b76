"""Tests for CSV ingestion, table publishing and scratch directories. The malformed files are synthetic."""

import gzip
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.support import collect_sorted_rows
from touchline.plans.load.jobs import read_result_files
from touchline.runtime import ScratchScope, scratch_folder, shared_folder
from touchline.schemas import RAW_RESULTS
from touchline.sources.files import Location
from touchline.sources.store import Store


def test_quarantines_rejected_files_and_malformed_lines(spark, data, target):
    csv_lines = [
        RAW_RESULTS.header,
        "short,line",
        "",
        "," * 9,
        'cut,"off',
        'stray"quote',
    ]
    line_rows = [("good", n, text) for n, text in enumerate(csv_lines, start=1)] + [
        ("bad", 1, "date;team"),
        ("bad", 2, "x"),
    ]
    parsed_df = read_result_files(spark, data(result_lines=line_rows), target)

    assert collect_sorted_rows(parsed_df) == [("good", 2, "short", "line", *[None] * 7)]
    quarantine_store = Store(spark, target)
    assert collect_sorted_rows(quarantine_store.read("refused_files")) == [
        ("bad", 1, "date;team"),
        ("bad", 2, "x"),
    ]
    assert collect_sorted_rows(
        quarantine_store.read("broken_lines"), "file_name", "line_no", "reason"
    ) == [
        ("good", 4, "too_many_fields"),
        ("good", 5, "bad_quoting"),
        ("good", 6, "bad_quoting"),
    ]


def test_publish_is_atomic_and_open_readers_keep_their_snapshot(spark, target):
    writer = Store(spark, target)
    writer.overwrite({"a": spark.range(1), "b": spark.range(1), "c": spark.range(1)})
    staged = writer.stage_all({"a": spark.range(5, 6), "b": spark.range(7, 8)})
    snapshot_reader = Store(spark, target)
    writer.publish({"a": staged["a"], "b": writer.extended("b", staged["b"])})

    assert [collect_sorted_rows(snapshot_reader.read(name)) for name in "abc"] == [
        [(0,)],
        [(0,)],
        [(0,)],
    ]
    assert [collect_sorted_rows(Store(spark, target).read(name)) for name in "abc"] == [
        [(5,)],
        [(0,), (7,)],
        [(0,)],
    ]


def test_stale_writer_cannot_overwrite_newer_version(spark, target):
    writer = Store(spark, target)
    stale_writer = Store(spark, target)
    writer.overwrite({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.overwrite({"a": spark.range(9)})
    assert Store(spark, target).read("a").count() == 1


def test_superseded_folders_are_retained_and_exclude_staged_folders(spark, target):
    store = Store(spark, target)
    store.overwrite({"a": spark.range(1)})
    previous_version = store.tables["a"]
    store.overwrite({"a": spark.range(2)})
    store.stage("a", spark.range(3))
    assert store.superseded_folders() == previous_version.folders
    assert previous_version.read(spark).count() == 1


def test_published_store_is_relocatable(spark, tmp_path):
    Store(spark, str(tmp_path / "first place")).overwrite({"a": spark.range(2)})
    new_path = (tmp_path / "first place").rename(tmp_path / "second")
    assert collect_sorted_rows(Store(spark, str(new_path)).read("a")) == [(0,), (1,)]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir = scratch_folder(spark, "x")
    second_dir = scratch_folder(spark, "x")
    assert first_dir != second_dir
    assert first_dir.startswith(f"{Location(spark, shared_folder(spark)).uri}/")


def test_clear_removes_only_folders_created_in_scope(spark):
    before = scratch_folder(spark, "x")
    with ScratchScope() as scope:
        inside = scratch_folder(spark, "x")
    after = scratch_folder(spark, "x")
    scope.clear()
    assert [Location(spark, folder).exists() for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
