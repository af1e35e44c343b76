"""Tests for the CLI, from loading CSV files to querying the results."""

import pytest

from tests.support import parse_iso_date, collect_sorted_rows
from touchline import cli
from touchline.catalog import JOBS
from touchline.config import UpsetRule
from touchline.schemas import RAW_RATINGS, RAW_RESULTS
from touchline.sources.jdbc import default_database


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_describes_every_job(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert descriptions.keys() == JOBS.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_load_then_report_and_query(spark, run, tmp_path, target):
    (tmp_path / "results.csv").write_text(
        f"{RAW_RESULTS.header}\n6/11/2010,Alba,Czechia,0,2,Gold Cup,,Alba,FALSE\n"
    )
    (tmp_path / "ratings.csv").write_text(
        f"{RAW_RATINGS.header}\n2010-01-01,Alba,1800,\n2010-01-01,Czechia,1500,\n"
    )
    run("load", tmp_path / "results.csv", tmp_path / "ratings.csv", target)
    assert "Combined 2 records" in run(
        "consolidate", tmp_path / "ratings.csv", tmp_path / "raw", "--ratings"
    )
    assert "matches" in run(
        "publish", target, default_database(spark).url, "mirror", tmp_path / "left_out"
    )

    run(
        "run",
        "top_underdogs",
        target,
        "--set",
        "rule.min_matches=1",
        "--output",
        tmp_path / "out",
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("Gold Cup", 1, "Czech Republic", 1, 1, 100.0)
    ]
    assert "Czech Republic" in run("sql", target, "SELECT away_team FROM match_details")


def test_options_are_cast_to_the_types_of_their_defaults():
    assignments = [
        "top=3",
        "rule.loss_gap=200",
        "rule.draw_gap=300",
        "window.start=2010-01-01",
        "tournament=Gold Cup",
    ]
    options = cli.parse_job_options(JOBS["top_underdogs"], assignments)
    assert (options["top"], options["rule"], options["tournament"]) == (
        3,
        UpsetRule(6, 200, 300),
        "Gold Cup",
    )
    assert options["window"].start == parse_iso_date("2010-01-01")
    assert cli.parse_job_options(JOBS["rating_trends"], ["teams=Isle, North;Alba"])[
        "teams"
    ] == ("Isle, North", "Alba")
    assert cli.parse_job_options(JOBS["merge_teams"], ["fixes=Old Alba>Alba;B>C"])[
        "fixes"
    ] == {"Old Alba": "Alba", "B": "C"}


def test_unknown_option_error_lists_valid_options():
    with pytest.raises(ValueError, match="it takes: window.start, window.end, top"):
        cli.parse_job_options(JOBS["top_ratings"], ["limit=3"])
