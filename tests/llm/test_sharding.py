from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_sorted_rows
from touchline.llm.sharding import write_shuffled


def test_assigns_each_row_a_unique_slot_in_balanced_shards(spark, target):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 20_000), "twice", "twice", "no id"]
    docs_df = create_documents_df(
        spark, texts, [*range(len(texts) - 3), 99, 99, None]
    ).withColumn("tags", F.expr("map(1, 2)"))
    sharded_df = write_shuffled(docs_df, target, shards=4, bucket_bytes=20_000)
    assert collect_sorted_rows(
        sharded_df.drop("shard", "slot", "tags")
    ) == collect_sorted_rows(docs_df.drop("tags"))
    expected_positions = [
        (shard, slot) for shard, size in enumerate([5, 5, 5, 4]) for slot in range(size)
    ]
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected_positions
    for file in Path(target).rglob("*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))
    with pytest.raises(FileExistsError):
        write_shuffled(docs_df, target)


def test_order_is_random_and_depends_on_seed_not_partitioning(spark, tmp_path):
    docs_df = create_documents_df(spark, ["one text for all"] * 4000)

    def shuffle_and_collect_ids(df, seed, dir_name):
        sharded_df = write_shuffled(
            df, str(tmp_path / dir_name), 4, seed, bucket_bytes=200_000
        )
        return [
            doc_id
            for _, _, doc_id in collect_sorted_rows(
                sharded_df, "shard", "slot", "doc_id"
            )
        ]

    baseline_order = shuffle_and_collect_ids(docs_df, 1, "first")
    assert baseline_order == shuffle_and_collect_ids(docs_df.repartition(3), 1, "again")
    for other_order in (
        range(4000),
        shuffle_and_collect_ids(docs_df, 2, "other"),
        np.roll(baseline_order, 1),
    ):
        assert abs(np.corrcoef(baseline_order, other_order)[0, 1]) < 0.06
    quartile_counts = Counter(
        (position // 1000, doc_id // 1000)
        for position, doc_id in enumerate(baseline_order)
    )
    assert len(quartile_counts) == 16 and all(
        200 < count < 300 for count in quartile_counts.values()
    )


def test_fewer_rows_than_shards(spark, target):
    positions = collect_sorted_rows(
        write_shuffled(create_documents_df(spark, ["a", "b", "c"]), target),
        "shard",
        "slot",
    )
    assert positions == [(0, 0), (2, 0), (5, 0)]


def test_duplicate_rows_are_distributed_evenly_across_shards(spark, target):
    docs_df = spark.range(15_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'same' AS text", "map(1, 2) AS first"
    )
    sharded_df = write_shuffled(docs_df, target, shards=4, bucket_bytes=200_000)
    duplicates_per_shard = dict(
        sharded_df.filter("doc_id IS NULL").groupBy("shard").count().collect()
    )
    assert (
        sharded_df.select("shard", "slot").distinct().count() == 15_000
        and sum(duplicates_per_shard.values()) == 5_000
    )
    assert all(1_100 < duplicates_per_shard.get(shard, 0) < 1_400 for shard in range(4))
