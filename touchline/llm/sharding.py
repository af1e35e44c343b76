"""Shuffle a corpus into training shards with a two-pass external shuffle, using only built-in functions.

The first pass assigns records to buckets by a seeded hash. The second loads, permutes and writes one
bucket at a time. A uniform assignment followed by a uniform permutation of each bucket is a uniform
permutation of the whole corpus, which is then split into equally sized shards.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.documents import require_empty_output_dir

# Estimated memory per record, excluding its text.
_RECORD_OVERHEAD_BYTES = 256

_COPIES_PER_BLOCK = 4096


def write_shuffled(
    docs: DataFrame,
    output_path: str,
    shards: int = 8,
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write all rows in random order as Parquet under ``output_path/shard=N``, and return the written data.

    Rows keep their columns and gain ``shard`` and ``slot``, which replace columns of those names. Slots
    are contiguous from 0, and shard sizes differ by at most one row. The order depends on the
    rows, ``seed`` and ``bucket_bytes``, but not on how the input is partitioned. A task holds a few
    copies of one bucket of about ``bucket_bytes`` in memory.

    Duplicate texts and rows are distributed like any others, and each gets its own slot. Nulls are preserved,
    a text larger than ``bucket_bytes`` only enlarges its own bucket, and empty input produces no shards.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    spark = docs.sparkSession
    output_dir = require_empty_output_dir(spark, output_path)
    docs = docs.drop("shard", "slot")
    aggregates = F.count("*"), F.count_distinct("doc_id"), F.sum(F.octet_length("text"))
    n_rows, n_distinct_ids, text_bytes = docs.agg(*aggregates).first()
    n_buckets = max(
        math.ceil(((text_bytes or 0) + n_rows * _RECORD_OVERHEAD_BYTES) / bucket_bytes),
        1,
    )

    keyed = docs.select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
        F.struct("*").alias("row"),
    )
    bucketed = (
        keyed if n_distinct_ids == n_rows else _salt_duplicate_rows(keyed, n_buckets)
    ).select(
        F.pmod("key", F.lit(n_buckets)).cast("int").alias("bucket"),
        F.struct("key", "row").alias("record"),
    )
    # Spark seeds its permutation with the partition id, so pin each bucket to the partition with the
    # same id. The bucket offset is unioned in as an extra row to avoid joining it to the records.
    grouped = (
        bucketed.unionByName(
            _compute_bucket_offsets(bucketed), allowMissingColumns=True
        )
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("records"), F.max("offset").alias("offset"))
    )
    permuted = grouped.select(
        "offset",
        F.posexplode(_fisher_yates_shuffle("records", seed)).alias("place", "record"),
    )

    shard_expr = f"(offset + place) * {shards} div {max(n_rows, 1)}"
    shard_start_expr = f"(({shard_expr}) * {n_rows} + {shards - 1}) div {shards}"
    sharded = permuted.selectExpr(
        "record.row.*",
        f"offset + place - {shard_start_expr} AS slot",
        f"int({shard_expr}) AS shard",
    )
    sharded.sortWithinPartitions("shard", "slot").write.mode("append").partitionBy(
        "shard"
    ).parquet(output_dir)
    return spark.read.schema(sharded.schema).parquet(output_dir)


def _salt_duplicate_rows(keyed: DataFrame, n_partitions: int) -> DataFrame:
    """Salt the keys of duplicate rows so that they do not all hash to one bucket.

    Duplicates are counted per task and regenerated in blocks, so no task handles all copies of a row.
    """
    row_counts = keyed.groupBy("key", "row").agg(F.count("*").alias("copies"))
    block_starts = f"explode(sequence(0L, copies - 1, {_COPIES_PER_BLOCK}L)) AS first"
    blocks = row_counts.selectExpr(
        "xxhash64(key, to_json(row)) AS key", "row", "copies", block_starts
    )
    salt = F.expr(
        f"explode(sequence(first, least(first + {_COPIES_PER_BLOCK}, copies) - 1))"
    )
    exploded = blocks.repartition(n_partitions, "key", "first").withColumn("copy", salt)
    return exploded.select(F.xxhash64("key", "copy").alias("key"), "row")


def _compute_bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Return the number of records preceding each bucket. The global window processes only one row per bucket."""
    sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("size"))
    return sizes.select(
        "bucket",
        (F.sum("size").over(Window.orderBy("bucket")) - F.col("size")).alias("offset"),
    )


def _fisher_yates_shuffle(records_col: str, seed: int) -> Column:
    """Apply Spark's Fisher-Yates ``shuffle``, sorting by key first so that task retries are deterministic."""
    sorted_records = F.array_sort(
        records_col,
        lambda a, b: (a["key"] > b["key"]).cast("int")
        - (a["key"] < b["key"]).cast("int"),
    )
    return F.shuffle(sorted_records, seed)
