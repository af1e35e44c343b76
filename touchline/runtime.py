"""Spark session helpers, shared scratch space and fault-tolerant lineage truncation."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from touchline.sources.files import TemporaryFolder

# Join strategies are left to adaptive query execution, which broadcasts based on runtime sizes and
# otherwise splits skewed partitions. The discovery threshold lets the driver list a few hundred year
# partitions without launching a job. RocksDB keeps streaming state off-heap.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# By default Parquet falls back from dictionary to plain encoding when a column has about 50,000 distinct
# names, or when its small first page contains no repeated values.
_COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 8 << 20,
    "parquet.page.size": 4 << 20,
    "parquet.page.row.count.limit": 200_000,
}

_open_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch_scope", default=None
)


def get_session(app_name: str = "touchline") -> SparkSession:
    """Return a session with the recommended settings; master and sizing come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM: true for ``local`` masters, but not ``local-cluster``."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a single-process session may do without one; it is given a temporary folder that ends with it.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(
        TemporaryFolder(spark, f"file:{tempfile.gettempdir()}", "touchline").uri
    )
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits or its scope is cleared."""
    folder = TemporaryFolder(spark, shared_folder(spark), f"touchline-{label}")
    if scope := _open_scope.get():
        scope.folders.append(folder)
    return folder.uri


class ScratchScope:
    """Tracks the scratch folders created in its ``with`` block, so that iterative jobs can delete them early."""

    def __init__(self) -> None:
        self.folders: list[TemporaryFolder] = []

    def __enter__(self) -> "ScratchScope":
        self._token = _open_scope.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _open_scope.reset(self._token)

    def clear(self) -> None:
        while self.folders:
            self.folders.pop().remove()


def compact_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer tuned to keep Parquet files small for high-cardinality string columns."""
    return rows.write.options(**_COMPACT_PARQUET)


def materialize(rows: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Write ``rows`` to Parquet in shared scratch space and return a DataFrame that reads it back.

    This truncates lineage and gives downstream joins size statistics for broadcast decisions.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, label)
    (compact_parquet_writer(rows) if compact else rows.write).mode("append").parquet(
        folder
    )
    return spark.read.schema(rows.schema).parquet(folder)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's scratch scope and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
