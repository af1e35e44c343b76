"""Top-N, rank and median operators that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, or overall if ``group_by`` is empty, with a 1-based ``position``.

    Spark applies the limit before the shuffle, so a skewed group contributes at most ``n`` rows
    per input partition.
    """
    if not group_by:
        df = df.orderBy(*order_by).limit(n)
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def rank_descending(df: DataFrame, value: str, rank_column: str) -> DataFrame:
    """Add a 1-based rank by descending ``value``. As with SQL ``RANK``, ties share a rank and leave a gap.

    ``value`` must have low cardinality, like rating points, because the window runs over its histogram.
    """
    preceding_window = Window.orderBy(F.desc(value)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1
    return df.join(
        df.groupBy(value).count().select(value, rank.alias(rank_column)), value
    )


def histogram_median(value: str, count: str) -> Column:
    """Compute the exact median of a histogram, averaging the two middle values if the total count is even.

    Pre-aggregating to counts leaves one row per distinct value, regardless of group size.
    """
    return F.percentile(value, 0.5, F.col(count))
