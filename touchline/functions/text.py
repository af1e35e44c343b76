"""Parsing and cleaning of raw strings: missing values, names, numbers and dates.

Each function takes a column name and returns a built-in expression that never raises, regardless of
the input value or whether ANSI mode is enabled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.config import (
    DATE_FORMATS,
    MAX_NAME_LENGTH,
    MISSING_MARKERS,
    TEAM_ALIASES,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

_NUMBER_PATTERN = r"[+-]?\d+(\.\d+)?"

# Matches years 1678 to 2261; anything outside that range is a typo or a placeholder such as 9999.
_YEAR_PATTERN = r"(2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])"

# Two-digit years map to the range 1927 to 2026.
_SHORT_YEAR_PATTERNS = {19: r"(2[7-9]|[3-9]\d)", 20: r"([01]\d|2[0-6])"}

# Regexes for each named date format, with the replacement that normalizes a match to Y-M-D. A value starting
# with a valid month is never valid only as a day-first date, so in this order the first match can be used.
_DATE_PATTERNS = {
    "Y-M-D": {rf"{_YEAR_PATTERN}-\d\d?-\d\d?": None},
    "M/D/Y": {rf"(0?\d|1[0-2])/(\d\d?)/{_YEAR_PATTERN}": "$3-$1-$2"},
    "D/M/Y": {rf"(\d\d?)/(\d\d?)/{_YEAR_PATTERN}": "$3-$2-$1"},
    "Y/M/D": {rf"{_YEAR_PATTERN}/(\d\d?)/(\d\d?)": "$1-$2-$3"},
    "Y-M-D HH:MM:SS": {
        rf"({_YEAR_PATTERN}-\d\d?-\d\d?) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d": "$1"
    },
    "M/D/YY": {
        rf"(\d\d?)/(\d\d?)/{years}": f"{century}$3-$1-$2"
        for century, years in _SHORT_YEAR_PATTERNS.items()
    },
    "D/M/YY": {
        rf"(\d\d?)/(\d\d?)/{years}": f"{century}$3-$2-$1"
        for century, years in _SHORT_YEAR_PATTERNS.items()
    },
}


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A *{pattern} *\z'"


def is_missing(column: str) -> Column:
    """True for null, empty strings and exact matches of a missing-value marker."""
    return F.expr(f"{column} IS NULL OR {column} IN ({_MISSING_MARKERS_SQL})")


def null_if_missing(column: str) -> Column:
    return F.when(~is_missing(column), F.col(column))


def is_too_long(column: str) -> Column:
    """True if a name has more code points than the warehouse allows; byte length is a cheap pre-check."""
    return F.expr(
        f"octet_length({column}) > {MAX_NAME_LENGTH} AND length({column}) > {MAX_NAME_LENGTH}"
    )


def clean_name(column: str, aliases: Mapping[str, str] = TEAM_ALIASES) -> Column:
    """Replace no-break spaces with spaces, then map exact alias matches to their canonical name."""
    normalized = F.expr(f"replace({column}, '{NO_BREAK_SPACE}', ' ')")
    if not aliases:
        return normalized
    alias_map = F.create_map(
        *(F.lit(name) for pair in aliases.items() for name in pair)
    )
    return F.coalesce(F.try_element_at(alias_map, normalized), normalized)


def read_number(column: str) -> Column:
    """Parse a decimal number, truncating toward zero; null if it is malformed or overflows 32 bits."""
    # Fast path: most scores are a single character, which the cast handles correctly without the regex.
    is_parseable = (
        f"octet_length({column}) = 1 OR {_full_match_sql(column, _NUMBER_PATTERN)}"
    )
    return F.expr(
        f"CASE WHEN {is_parseable} THEN try_cast(substring_index({column}, '.', 1) AS int) END"
    )


def read_date(column: str, forms: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date with the first format in ``forms`` that yields a valid date; null if none does.

    A format is one of Y-M-D, M/D/Y, D/M/Y, Y/M/D, Y-M-D HH:MM:SS, M/D/YY and D/M/YY, or a Spark
    datetime pattern such as ``dd.MM.yyyy``.
    """

    def parse_with_pattern(pattern: str, replacement: str | None) -> Column:
        date_sql = (
            f"regexp_replace({column}, r'{pattern}', '{replacement}')"
            if replacement
            else column
        )
        return F.expr(
            f"IF({_full_match_sql(column, pattern)}, try_cast({date_sql} AS date), NULL)"
        )

    def build_parse_exprs(date_format: str) -> list[Column]:
        if date_format not in _DATE_PATTERNS:
            return [F.try_to_date(F.trim(column), date_format)]
        return [
            parse_with_pattern(*rule) for rule in _DATE_PATTERNS[date_format].items()
        ]

    return F.coalesce(
        *(expr for date_format in forms for expr in build_parse_exprs(date_format))
    )


def date_form(column: str) -> Column:
    """Return the name of the format that ``read_date`` uses for a value by default."""
    format_patterns = [
        (fmt, pattern) for fmt in DATE_FORMATS for pattern in _DATE_PATTERNS[fmt]
    ]
    branches = [
        f"WHEN {_full_match_sql(column, pattern)} THEN '{fmt}'"
        for fmt, pattern in format_patterns
    ]
    return F.expr(f"CASE {' '.join(branches)} END")
