"""Tests for consolidating CSV files with different headers. All files, including malformed ones, are synthetic."""

import pytest

from tests.support import collect_sorted_rows
from touchline.plans.load.consolidation import consolidate
from touchline.plans.load.jobs import clean_ratings
from touchline.schemas import RAW_RATINGS
from touchline.sources.store import Store


@pytest.fixture
def combine(spark, tmp_path_factory, target):
    def consolidate_files(files):
        input_dir = tmp_path_factory.mktemp("files")
        for name, text in files.items():
            (input_dir / name).write_bytes(text.encode())
        return collect_sorted_rows(
            consolidate(spark, str(input_dir), target, RAW_RATINGS)
        )

    return consolidate_files


def test_parses_each_file_using_its_own_header(spark, combine, target):
    files = {
        "plain.csv": 'src_seq,date,team,rating,change\n7,2010-01-01," Al\nba\\",1500,NA\nx,2010-01-01,Alba,1,2\n',
        "sent [2] 100%.csv": '"note","change","rating","team","rating_date","src_seq"\r\n"","","NA","""B"", C","","3"',
        "empty.csv": "",
    }
    assert combine(files) == [
        (3, None, '"B", C', None, None),
        (7, "2010-01-01", " Al\nba\\", "1500", None),
    ]
    malformed_df = Store(spark, target).read("broken_ratings")
    assert collect_sorted_rows(malformed_df, "record_no", "line_text", "reason") == [
        (2, "x,2010-01-01,Alba,1,2", "bad_position")
    ]
    assert collect_sorted_rows(clean_ratings(spark, target), "src_seq") == [(7,)]
    with pytest.raises(FileExistsError):
        combine(files)


def test_records_without_src_seq_are_ordered_by_file_name_across_headers(combine):
    standard_csv = "date,team,rating,change\n,{},,\n"
    reordered_csv = "team,date,change,rating\n{},,,\n"
    rows = combine(
        {
            "1.csv": standard_csv.format("A"),
            "2.csv": reordered_csv.format("B"),
            "3.csv": standard_csv.format("C"),
        }
    )
    assert [row[2] for row in rows] == ["A", "B", "C"]
