"""Iterative message passing over a graph without reshuffling its links.

On every iteration, a plain join would either broadcast all values through the driver or shuffle all
links. Here the links are partitioned by source once and cached, so only the values are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIN_LINKS_PER_PARTITION = 50_000
_LINKS_PER_PARTITION = 8_000_000


@contextmanager
def resident_links(links: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache ``links`` and yield a function that maps ``(node, value)`` rows to a ``(node, flow)`` row per link.

    A link is a directed edge from ``source`` to ``node``; its flow is ``weight`` times the source's value.
    ``links`` should be a table scan: it is read several times, and again if an executor loses a partition.
    """
    num_links = links.count()
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, num_links // _MIN_LINKS_PER_PARTITION),
        math.ceil(num_links / _LINKS_PER_PARTITION),
        2,
    )
    # Sources larger than half a partition are salted across all partitions. There are at most two per partition.
    skewed_sources = (
        links.groupBy("source")
        .count()
        .filter(
            F.col("count")
            > max(num_links / num_partitions / 2, _MIN_LINKS_PER_PARTITION)
        )
    )
    hot_keys = (
        [row.source for row in skewed_sources.collect()]
        if num_links > _MIN_LINKS_PER_PARTITION
        else []
    )
    num_salts = F.when(F.col("source").isin(hot_keys), num_partitions).otherwise(1)
    join_keys = ["source", "lane"] if hot_keys else ["source"]
    partitioned = links.withColumn("lane", F.pmod(F.hash("node"), num_salts)).select(
        *join_keys, "node", "weight"
    )
    partitioned = partitioned.repartition(num_partitions, *join_keys).persist()

    def propagate(values: DataFrame) -> DataFrame:
        messages = values.selectExpr("node AS source", "value")
        if hot_keys:
            messages = messages.withColumn(
                "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
        return partitioned.join(messages.hint("shuffle_hash"), join_keys).selectExpr(
            "node", "weight * value AS flow"
        )

    try:
        # Populate the cache now: Spark only uses its partitioning once it is materialized.
        partitioned.count()
        yield propagate
    finally:
        partitioned.unpersist()
