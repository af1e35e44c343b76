"""Test helpers for inspecting shuffles in a job's physical plans."""

import re

from pyspark.sql import DataFrame, DataFrameWriter

from touchline.runtime import session_settings


def record_plans(monkeypatch) -> list[tuple[str, str]]:
    """Return a list that captures the output path and physical plan of every subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, *args, **kwargs):
        plans.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def get_shuffle_partitionings(plan: str) -> list[str]:
    """Return the partitioning of each shuffle exchange in a physical plan."""
    return re.findall(r"\bExchange (.*)", plan)


def count_shuffled_rows(df: DataFrame, partition_key: str = "") -> int:
    """Run ``df`` with AQE and auto-broadcast disabled and count shuffled rows, optionally only for ``partition_key``."""

    def sum_shuffle_records(node) -> int:
        children = node.children()
        count = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        if (
            node.nodeName() == "Exchange"
            and partition_key in node.outputPartitioning().toString()
        ):
            count += node.metrics().apply("shuffleRecordsWritten").value()
        return count

    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(df.sparkSession, settings):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())
