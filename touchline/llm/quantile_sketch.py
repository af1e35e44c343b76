"""Mergeable quantile sketches stored as DataFrame rows, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch counts positive values in buckets whose bounds grow by a constant factor. Its size depends on
the range of the values but not on their count: about 115 buckets per order of magnitude. Merging adds
counts, so sketches of tasks, groups or days combine to exactly the sketch of all their values.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch the positive values of ``value_col`` per group, returning ``keys``, ``bucket`` and the count ``n``."""
    bucket = F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return (
        df.filter(F.col(value_col) > 0)
        .groupBy(*keys, bucket)
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def rescale_sketches(
    sketches: DataFrame, keys: Sequence[str], target_count: int
) -> DataFrame:
    """Resample each sketch to ``target_count`` values at evenly spaced quantiles, setting its weight in a merge."""
    scaled_count = F.expr(
        f"bigint(round(reached / all * {target_count}) - round((reached - n) / all * {target_count})) AS n"
    )
    return (
        _with_running_counts(sketches, keys)
        .select(*keys, "bucket", scaled_count)
        .filter("n > 0")
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return ``keys``, the count ``n``, and for each named probability the smallest value whose CDF reaches it."""
    cumulative = _with_running_counts(sketches, keys)
    bucket_value = F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") * (1 - RELATIVE_ERROR)
    quantiles = (
        F.min(F.when(F.col("reached") >= p * F.col("all"), bucket_value))
        for p in probabilities.values()
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(q.alias(name) for q, name in zip(quantiles, probabilities)),
    )


def _with_running_counts(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys)
    return sketches.withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("bucket")),
            "all": F.sum("n").over(window),
        }
    )
