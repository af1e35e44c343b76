"""Rounding and date helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.config import DateWindow


def round_two_decimals(value: Column) -> Column:
    """Round to two decimals as NumPy does: scale the double by 100 and round half to even.

    ``round`` and ``bround`` use the decimal representation instead, and round 23/40 to 0.58, not 0.57.
    """
    return F.rint(value * 100) / 100


def rounded_mean(total: str, count: str) -> Column:
    return round_two_decimals(F.expr(f"{total} / {count}"))


def percentage(numerator: str, denominator: str) -> Column:
    """Return a rounded percentage. Multiplying before dividing keeps the last digit stable."""
    return round_two_decimals(F.expr(f"(100 * {numerator}) / {denominator}"))


def in_window(column: str, window: DateWindow) -> Column:
    return F.expr(
        f"{column} >= DATE '{window.start}' AND {column} < DATE '{window.end}'"
    )


def decade(year: str) -> Column:
    """Round a year down to a multiple of ten."""
    return F.expr(f"{year} - pmod({year}, 10)")


def decade_label(column: str) -> Column:
    """Format a decade as a label, e.g. 1990 as ``1990s``."""
    return F.expr(f"concat(string({column}), 's')")
