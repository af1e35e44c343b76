"""Helpers for running vectorized code inside Spark tasks, on chunks of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from touchline.runtime import shared_folder
from touchline.sources.files import TemporaryFolder

Batches = Iterator[pa.RecordBatch]

# Vectorized code needs a few dozen bytes of memory per byte of text, and is fastest when that fits in the CPU cache.
CHUNK_BYTES = 1 << 20


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_text_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of about ``CHUNK_BYTES`` of text, without splitting any text."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_chunks(batches)), schema
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches at row boundaries into chunks of at most ``chunk_bytes`` of ``text``, excluding the last row."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def release_memory() -> None:
    """Release unused memory to the OS. A reused worker would otherwise stay at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Split a sequence into non-empty slices that weigh at most ``target_weight``, excluding their last element."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(offsets // target_weight, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    ]


def rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches; groups must be small."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


@cache
def ship_package(context: SparkContext) -> None:
    """Distribute Touchline's source to the executors, once per application, so that they need not install it."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    zip_path = (
        TemporaryFolder(spark, shared_folder(spark), "touchline-source")
        / f"touchline-{uuid.uuid4().hex}.zip"
    )
    zip_path.create_bytes(zip_buffer.getvalue())
    context.addPyFile(zip_path.uri)
