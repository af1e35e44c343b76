"""Tests for parsing and normalizing raw text. The malformed values are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import parse_iso_date
from touchline.functions.numeric import round_two_decimals
from touchline.functions.text import (
    clean_name,
    is_missing,
    is_too_long,
    read_date,
    read_number,
)
from touchline.runtime import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    def assert_column_values(column_fn, expected):
        input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
        assert dict(input_df.select("text", column_fn("text")).collect()) == expected

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_column_values


def test_dates_are_parsed_month_first_where_possible(check):
    valid_dates = {
        "1872-11-30": "1872-11-30",
        " 2001-2-3 ": "2001-02-03",
        " 2/3/2001 ": "2001-02-03",
        "12/11/2001": "2001-12-11",
        "13/2/2001": "2001-02-13",
        "2001/2/3": "2001-02-03",
        "1678-1-1": "1678-01-01",
        "31/12/2261": "2261-12-31",
    }
    check(
        read_date,
        {text: parse_iso_date(iso_date) for text, iso_date in valid_dates.items()},
    )


def test_invalid_and_malformed_dates_parse_to_null(check):
    invalid_dates = [
        "2003-02-29",
        "2/30/2004",
        "7/8/94",
        "1677-12-31",
        "2262-1-1",
        "2001-02",
        "2001-02-03\n",
    ]
    check(read_date, dict.fromkeys(invalid_dates))


def test_numbers_are_truncated_toward_zero_and_must_fit_int32(check):
    check(
        read_number,
        {
            "2003.7": 2003,
            "-1.9": -1,
            " +7 ": 7,
            "-2147483648": -(2**31),
            "2147483648": None,
        },
    )
    check(
        read_number,
        dict.fromkeys(["3 (aet)", "1.", ".5", "1e3", "-", " ", "\t", "٣", "2\n"]),
    )


def test_aliases_apply_to_whole_names_after_normalizing_non_breaking_spaces(check):
    check(
        clean_name,
        {
            "West\xa0Germany": "Germany",
            "Northern\xa0Ireland": "Northern Ireland",
            "Ireland ": "Ireland ",
        },
    )


def test_custom_aliases_support_special_characters(check):
    aliases = {"Côte d'Ivoire": "Ivory\\Coast", "${spark.app.name}": 'Isle "B"'}
    check(lambda column: clean_name(column, aliases), {**aliases, "Czechia": "Czechia"})


def test_missing_value_markers_require_exact_match(check):
    check(
        is_missing,
        {None: True, "": True, "NA": True, "na": False, " ": False, "NA ": False},
    )


def test_name_length_counts_code_points(check):
    check(is_too_long, {"\U00020bb7" * 100: False, "x" * 100: False, "x" * 101: True})


def test_rounds_scaled_double_half_to_even(check):
    check(
        lambda column: round_two_decimals(F.col(column)),
        {17 / 8: 2.12, 23 / 40: 0.57, 49 / 40: 1.23},
    )
