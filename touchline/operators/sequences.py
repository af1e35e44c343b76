"""Ordered window calculations for skewed keys that are too large for one task.

A window sends all rows of a key to one task. Here large keys are split into blocks of consecutive
rows. Each block is processed independently, and only boundary data is shared between blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.numbering import number_rows
from touchline.runtime import materialize

BLOCK_ROWS = 50_000


def _assign_blocks(
    df: DataFrame, key: str, order_by: Sequence[str], block_rows: int, overlap: int = 0
) -> DataFrame:
    """Add a ``_block`` column that splits each key into consecutive blocks of at most ``block_rows`` rows.

    The last ``overlap`` rows of each block are copied into the next one and flagged as ``_borrowed``.
    """
    single_block_columns = {
        "_block": F.lit(0).cast("bigint"),
        "_borrowed": F.lit(False),
    }
    large_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > block_rows).select(key),
        "large-keys",
    )
    if large_keys.isEmpty():
        return df.withColumns(single_block_columns)

    block_expr = f"(_row - 1) DIV {block_rows}"
    split_rows = (
        number_rows(df.join(large_keys, key, "left_semi"), [key, *order_by], "_row")
        .withColumn(
            "_block",
            F.expr(
                f"explode(sequence({block_expr}, (_row - 1 + {overlap}) DIV {block_rows}))"
            ),
        )
        .withColumn("_borrowed", F.expr(f"_block > {block_expr}"))
        .drop("_row")
    )
    return (
        df.join(large_keys, key, "left_anti")
        .withColumns(single_block_columns)
        .unionByName(split_rows)
    )


def trailing_sums(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    window_size: int,
    sums: Mapping[str, Column],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add rolling ``sums`` over the preceding ``window_size`` rows of each key, or 0 if there are none.

    ``order_by`` must be unique within a key. The summed values should be integers: each sum is the
    difference of two running totals, which makes the cost independent of ``window_size``.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(*order_by)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _assign_blocks(df, key, order_by, block_rows, overlap=window_size)
        .withColumns(
            {
                name: F.coalesce(F.sum(expr).over(preceding_window), F.lit(0))
                for name, expr in sums.items()
            }
        )
        .withColumns(
            {
                name: F.col(name) - F.lag(name, window_size, 0).over(block_window)
                for name in sums
            }
        )
        .filter("NOT _borrowed")
        .drop("_block", "_borrowed")
    )


def longest_runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    condition: Column,
    sums: Mapping[str, Column],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each key's longest run of consecutive rows that satisfy ``condition``; ties go to the earliest.

    Returns ``key``, ``length``, ``sums`` over the run, ``first`` and ``last`` (values of the leading
    ``order_by`` column) and ``is_open``, which is true if the run includes the key's last row.
    """
    # Gaps and islands: within a block, each row that fails the condition starts a new segment (_piece).
    running_window = (
        Window.partitionBy(key, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segments = (
        _assign_blocks(df, key, order_by, block_rows)
        .withColumn("_piece", F.count_if(~condition).over(running_window))
        .groupBy(key, "_block", "_piece")
        .agg(
            F.count_if(condition).alias("length"),
            F.min(F.when(condition, F.col(order_by[0]))).alias("first"),
            F.max(F.when(condition, F.col(order_by[0]))).alias("last"),
            *(
                F.sum(F.when(condition, expr)).alias(name)
                for name, expr in sums.items()
            ),
        )
    )

    # Only a block's first and last segments can cross a boundary; of the others, only the longest matters.
    block_window = Window.partitionBy(key, "_block")
    candidates = (
        segments.withColumn(
            "_rank",
            F.row_number().over(block_window.orderBy(F.desc("length"), "_piece")),
        )
        .withColumn("_last_piece", F.max("_piece").over(block_window))
        .filter("_rank = 1 OR _piece IN (0, _last_piece)")
    )

    # At most three rows per block remain. Segment 0 has no failing row, so it continues the previous run.
    key_window = Window.partitionBy(key).orderBy("_block", "_piece")
    runs = (
        candidates.withColumn("_run", F.count_if(F.col("_piece") > 0).over(key_window))
        .withColumn("is_open", F.lead("_piece").over(key_window).isNull())
        .groupBy(key, "_run")
        .agg(
            *(F.sum(name).alias(name) for name in ("length", *sums)),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.bool_or("is_open").alias("is_open"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc("length"), "_run")
    )
    return (
        runs.withColumn("_rank", rank)
        .filter("_rank = 1 AND length > 0")
        .drop("_rank", "_run")
    )
