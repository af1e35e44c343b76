"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from touchline.schemas import (
    FILE_LINES_SCHEMA,
    MATCHES,
    RAW_RATINGS,
    RAW_RESULTS,
    WAREHOUSE_TABLES,
)

TABLE_SCHEMAS = {
    "raw_results": RAW_RESULTS.schema,
    "raw_ratings": RAW_RATINGS.schema,
    "result_lines": FILE_LINES_SCHEMA,
    "staged_matches": MATCHES.schema,
    **{f"stored_{spec.name}": spec.schema for spec in WAREHOUSE_TABLES},
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
}


def write_table(path: Path, schema: str, rows: Sequence[Sequence]) -> None:
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            [[row[i] for row in rows] for i in range(len(fields))],
            schema=pa.schema(fields),
        ),
        path,
    )


def write_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    assert set(tables) <= set(TABLE_SCHEMAS)
    for name, schema in TABLE_SCHEMAS.items():
        write_table(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def parse_iso_date(text: str) -> date:
    return date.fromisoformat(text)


def make_raw_result(
    src_seq,
    match_date="2010-06-11",
    home="Alba",
    away="Bravia",
    score="1-0",
    tournament="Friendly",
    host="Alba",
):
    return (
        src_seq,
        match_date,
        home,
        away,
        *score.split("-"),
        tournament,
        "Port Town",
        host,
        "FALSE",
    )


def make_raw_rating(src_seq, rating_date, team, rating):
    return (src_seq, rating_date, team, str(rating), "0")


def make_match(
    match_id,
    match_date="2010-06-11",
    teams=(1, 2),
    score=(1, 0),
    ratings=(None, None),
    tournament=1,
    host=None,
):
    winner_id = None if score[0] == score[1] else teams[score[0] < score[1]]
    return (
        match_id,
        parse_iso_date(match_date),
        *teams,
        *score,
        tournament,
        host,
        winner_id,
        *ratings,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that two multisets of rows are equal, comparing floats within the tolerance and other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected
