"""The as-of join: give each row the latest observation of its key on or before its date.

Observations become spans of validity, and each span is listed under every period of the calendar
that it touches. The lookup is then an equi-join on key and period, in which

* a row meets at most ``PERIOD_DAYS`` spans and matches at most one, however long the history is,
* a busy key is spread over its periods, and adaptive execution splits a period that is still hot,
  which it could not do for a window, and
* the rows are read once and may come from a stream.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 1024

# Periods count from 1970 and cover 1869 to 2037. Earlier and later days share the outermost ones,
# so a span with no end, or a stray date in the year 9999, is listed a bounded number of times.
FIRST_PERIOD = -36
LAST_PERIOD = 23

# The column of a timeline that holds the key, for narrowing it to the keys of interest.
TIMELINE_KEY = "_key"


def _period_index(day: str) -> Column:
    return F.expr(
        f"int(least(greatest(floor(({day}) / {PERIOD_DAYS}), {FIRST_PERIOD}), {LAST_PERIOD}))"
    )


def latest_per_day(
    observations: DataFrame, key: str, date: str, order: str, values: Sequence[str]
) -> DataFrame:
    """Keep the observation with the highest ``order`` for each key and date.

    Afterwards a key has at most one row per day of the calendar, so a window over it is bounded.
    """
    return (
        observations.dropna(subset=[key, date])
        .groupBy(key, date)
        .agg(*(F.max_by(value, order).alias(value) for value in values))
    )


def with_validity_intervals(
    observations: DataFrame, key: str, date: str, order: str, values: Sequence[str]
) -> DataFrame:
    """Give each day's observation ``valid_to``: the date of the next one, or null for the last."""
    daily = latest_per_day(observations, key, date, order, values)
    return daily.withColumn(
        "valid_to", F.lead(date).over(Window.partitionBy(key).orderBy(date))
    )


def build_asof_history(
    observations: DataFrame, key: str, date: str, order: str, values: Sequence[str]
) -> DataFrame:
    """Prepare observations for any number of ``asof_join`` calls, which can fetch ``date`` and ``values``."""
    spans = with_validity_intervals(observations, key, date, order, values).selectExpr(
        f"{key} AS {TIMELINE_KEY}",
        f"unix_date({date}) AS _first_day",
        f"coalesce(unix_date(valid_to) - 1, {2**31 - 1}) AS _last_day",
        date,
        *values,
    )
    return spans.withColumn(
        "_period",
        F.explode(F.sequence(_period_index("_first_day"), _period_index("_last_day"))),
    )


def asof_join(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    date: str,
    fetch: Mapping[str, str],
    same_day: bool = True,
) -> DataFrame:
    """Add the observation in force on each row's date, keeping every row exactly once.

    ``history`` comes from ``timeline``, and ``fetch`` maps each new column to one of its columns.
    With ``same_day=False`` only earlier days count. Rows without an observation get nulls.
    """
    bounds = [TIMELINE_KEY, "_period", "_first_day", "_last_day"]
    spans = history.selectExpr(
        *bounds, *(f"{source} AS {name}" for name, source in fetch.items())
    )
    day = f"unix_date({date})" if same_day else f"unix_date({date}) - 1"
    in_force = F.expr(
        f"{TIMELINE_KEY} = {key} AND _first_day <= {day} AND {day} <= _last_day"
    )
    # The size estimate ignores the listing under several periods, so it must not justify a broadcast.
    return rows.join(
        spans.hint("merge"), in_force & (F.col("_period") == _period_index(day)), "left"
    ).drop(*bounds)
