"""Maximum value over the date intervals active on each day, computed without a range join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_active_value(
    intervals: DataFrame, start: str, end: str, value: str
) -> DataFrame:
    """For each distinct ``start`` date, return the maximum ``value`` of the intervals that contain it.

    Intervals are half-open, ``[start, end)``; a null ``end`` means the interval is open-ended.
    ``intervals`` is read more than once, so pass a materialized table rather than an expensive plan.

    As in a segment tree, the date range is divided into blocks of 1, 2, 4, ... days, and each interval
    decomposes into at most two blocks per level. Map-side aggregation of the maximum per block leaves
    fewer rows than twice the number of days. Each date then joins to its enclosing block at every level.
    """
    min_day, max_day = intervals.agg(
        F.min(F.unix_date(start)), F.max(F.unix_date(start))
    ).first()
    if min_day is None:
        return intervals.select(start, value)
    num_days = max_day - min_day + 1
    levels_expr = f"explode(sequence(0, {num_days.bit_length() - 1})) AS _level"

    offsets = intervals.selectExpr(
        value,
        f"unix_date({start}) - ({min_day}) AS _from",
        f"least(unix_date({end}) - ({min_day}), {num_days}) AS _to",
    )
    # Blocks _low to _high are fully contained in the interval. Only an odd _low and an even _high
    # are not already covered by a larger contained block.
    block_bounds = [
        "shiftright(_from - 1, _level) + 1 AS _low",
        "shiftright(_to, _level) - 1 AS _high",
    ]
    boundary_blocks = "stack(2, IF(_low % 2 = 1, _low, NULL), IF(_high % 2 = 0, _high, NULL)) AS _block"
    max_per_block = (
        offsets.selectExpr("*", levels_expr)
        .selectExpr(value, "_level", *block_bounds)
        .filter("_low <= _high")
        .selectExpr(value, "_level", boundary_blocks)
        .filter("_block IS NOT NULL")
        .groupBy("_level", "_block")
        .agg(F.max(value).alias(value))
    )
    date_blocks = (
        intervals.select(start)
        .distinct()
        .selectExpr(start, levels_expr)
        .withColumn(
            "_block", F.expr(f"shiftright(unix_date({start}) - ({min_day}), _level)")
        )
    )
    return (
        date_blocks.join(max_per_block, ["_level", "_block"])
        .groupBy(start)
        .agg(F.max(value).alias(value))
    )
