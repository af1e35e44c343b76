"""Parse and validate raw rows, splitting them into clean, typed rows and rejected rows.

All transformations are row-level and need no shuffle. All except ``parse_and_split`` also support streaming.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.config import DATE_FORMATS, TEAM_ALIASES
from touchline.functions.matches import winner_value
from touchline.functions.text import (
    clean_name,
    is_missing,
    is_too_long,
    read_date,
    read_number,
)
from touchline.runtime import materialize
from touchline.schemas import RAW_RATINGS, RAW_RESULTS, RawLayout

DRAW = "draw"


def parse_results(
    raw: DataFrame, aliases: Mapping[str, str] = TEAM_ALIASES
) -> DataFrame:
    """Return valid results with normalized team names and the winner's name. Duplicates are kept."""
    valid = _with_parsed_columns(raw, RAW_RESULTS).filter(~_is_invalid(RAW_RESULTS))
    return with_winner(valid.select(*_result_columns(aliases)))


def with_winner(results: DataFrame) -> DataFrame:
    return results.withColumn(
        "match_winner", F.coalesce(winner_value("home_team", "away_team"), F.lit(DRAW))
    )


def parse_scheduled_matches(
    raw: DataFrame, aliases: Mapping[str, str] = TEAM_ALIASES
) -> DataFrame:
    """Return unplayed matches: rows that are missing both scores but are otherwise valid."""
    scheduled_layout = replace(RAW_RESULTS, numbers=())
    scheduled = _with_parsed_columns(
        raw.filter(is_missing("home_score") & is_missing("away_score")),
        scheduled_layout,
    )
    teams = (
        clean_name(column, aliases).alias(column)
        for column in ("home_team", "away_team")
    )
    match_date = _parsed_column("result_date").alias("match_date")
    return scheduled.filter(~_is_invalid(scheduled_layout)).select(
        "src_seq", match_date, *teams, "tournament"
    )


def parse_ratings(
    raw: DataFrame, aliases: Mapping[str, str] = TEAM_ALIASES
) -> DataFrame:
    """Return valid ratings with normalized team names. Duplicates and placeholders are kept."""
    return (
        _with_parsed_columns(raw, RAW_RATINGS)
        .filter(~_is_invalid(RAW_RATINGS))
        .select(*_rating_columns(aliases))
    )


def parse_and_split(
    raw: DataFrame,
    layout: RawLayout,
    aliases: Mapping[str, str],
    date_formats: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Parse a batch into one scratch table and return its valid and rejected rows (see ``find_invalid_rows``)."""
    typed_columns = (
        _result_columns(aliases) if layout is RAW_RESULTS else _rating_columns(aliases)
    )
    flagged = _with_parsed_columns(raw, layout, date_formats).withColumn(
        "_rejected", _is_invalid(layout)
    )
    validated = flagged.select(
        "_rejected",
        F.when(F.col("_rejected"), F.struct(*raw.columns)).alias("_raw"),
        F.when(F.col("_rejected"), _first_validation_error(layout)).alias("_fault"),
        *typed_columns,
    )
    parsed = materialize(validated, f"parsed-{layout.source}", compact=True)
    valid = parsed.filter("NOT _rejected")
    rejected = parsed.filter("_rejected")
    return valid.drop("_rejected", "_raw", "_fault"), rejected.select(
        "_raw.*", "_fault.*"
    )


def select_team_names(raw_results: DataFrame) -> DataFrame:
    """Return the normalized ``home_team`` and ``away_team`` of every row without parsing other columns."""
    return raw_results.select(
        *(clean_name(column).alias(column) for column in ("home_team", "away_team"))
    )


def find_invalid_rows(raw: DataFrame, layout: RawLayout) -> DataFrame:
    """Return rejected rows with all raw columns plus ``reason``, ``column_name`` and ``raw_value``.

    Only the first error in each row is reported, ordered by error type and then by column.
    """
    rejected = _with_parsed_columns(raw, layout).filter(_is_invalid(layout))
    return rejected.select(
        *raw.columns, F.inline(F.array(_first_validation_error(layout)))
    )


def _result_columns(aliases: Mapping[str, str]) -> list[Column | str]:
    return [
        "src_seq",
        _parsed_column("result_date").alias("match_date"),
        clean_name("home_team", aliases).alias("home_team"),
        clean_name("away_team", aliases).alias("away_team"),
        _parsed_column("home_score").alias("home_team_score"),
        _parsed_column("away_score").alias("away_team_score"),
        "tournament",
        clean_name("country", aliases).alias("match_location"),
    ]


def _rating_columns(aliases: Mapping[str, str]) -> list[Column | str]:
    return [
        "src_seq",
        _parsed_column("rating_date").alias("rating_date"),
        clean_name("team", aliases).alias("country"),
        _parsed_column("rating").alias("rating"),
    ]


def _first_validation_error(layout: RawLayout) -> Column:
    checks = [
        *(("missing", column, is_missing(column)) for column in layout.checked),
        ("bad_date", layout.date, _parsed_column(layout.date).isNull()),
        *(
            ("bad_number", column, _parsed_column(column).isNull())
            for column in layout.numbers
        ),
        *(("name_too_long", column, is_too_long(column)) for column in layout.names),
    ]
    errors = [
        F.when(
            condition,
            F.expr(
                f"struct('{reason}' AS reason, '{column}' AS column_name, {column} AS raw_value)"
            ),
        )
        for reason, column, condition in checks
    ]
    return F.coalesce(*errors)


def _parsed_column(column: str) -> Column:
    return F.col(f"_read_{column}")


def _with_parsed_columns(
    raw: DataFrame, layout: RawLayout, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    parse_exprs = {column: read_number(column) for column in layout.numbers}
    parse_exprs[layout.date] = read_date(layout.date, date_formats)
    # The generator blocks predicate pushdown. With a plain projection, Catalyst would inline the
    # parsing into every downstream filter and evaluate it several times per row.
    parsed_columns = [
        expr.alias(f"_read_{column}") for column, expr in parse_exprs.items()
    ]
    return raw.select("*", F.inline(F.array(F.struct(*parsed_columns))))


def _is_invalid(layout: RawLayout) -> Column:
    parse_failures = [
        _parsed_column(column).isNull() for column in (layout.date, *layout.numbers)
    ]
    invalid_names = [
        is_missing(column) | is_too_long(column) for column in layout.names
    ]
    return reduce(or_, parse_failures + invalid_names)
