"""File-based streaming sources, and backfilling of streaming tables from existing data."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from touchline.runtime import compact_parquet_writer, run_in_parallel
from touchline.sources.files import Location
from touchline.sources.store import Store

_BATCH_PREFIX = "through_"
_MIN_OFFSET = -(2**63)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(folder)


def backfill(
    start_query: Callable[..., StreamingQuery],
    *tables: DataFrame,
    target: str | None = None,
    batches: int = 3,
) -> Store:
    """Replay whole tables through a streaming job in batches and return the store with its output.

    ``start_query`` takes one stream per table and a ``target``. Rows are batched in order of their first
    column, a non-null integer offset. The query stops after each batch and resumes from its
    checkpoint, as it would under a scheduler. A rerun continues after the last delivered offset,
    so it completes an interrupted backfill and picks up any rows appended since.
    """
    spark = tables[0].sparkSession
    root = Store(spark, target).root
    feeders = [
        _BatchFeeder(table, root / f"inbox-{index}", root / "pending", batches)
        for index, table in enumerate(tables)
    ]
    run_in_parallel(
        spark,
        *(partial(feeder.prepare, end) for feeder in feeders for end in feeder.batches),
    )
    while True:
        for feeder in feeders:
            feeder.deliver_next()
        start_query(
            *(feeder.stream() for feeder in feeders), target=root.uri
        ).awaitTermination()
        if not any(feeder.batches for feeder in feeders):
            return Store(spark, root.uri)


class _BatchFeeder:
    """Delivers a table's remaining rows to an inbox folder in equal-width ranges of its first column, the offset.

    Each batch folder is named after its end offset, so progress can be recovered by listing the inbox.
    """

    def __init__(
        self, table: DataFrame, inbox: Location, staging_root: Location, batches: int
    ):
        self._table = table
        self._inbox = inbox
        self._pending = staging_root / uuid.uuid4().hex
        offset, remaining = F.col(table.columns[0]), table
        if delivered_offsets := [
            int(name.removeprefix(_BATCH_PREFIX)) for name in inbox.names()
        ]:
            self._require_delivered(table.filter(offset <= max(delivered_offsets)))
            remaining = table.filter(offset > max(delivered_offsets))

        low, high = remaining.agg(F.min(offset), F.max(offset)).first()
        if low is None:
            # A stream needs at least one batch, even an empty one, to create its tables.
            self.batches = {} if delivered_offsets else {_MIN_OFFSET: remaining}
        else:
            ends = sorted(
                {
                    low + (high - low) * (batch + 1) // batches
                    for batch in range(batches)
                }
            )
            starts = [low, *(end + 1 for end in ends)]
            self.batches = {
                end: remaining.filter(offset.between(start, end))
                for start, end in zip(starts, ends)
            }

    def prepare(self, end_offset: int) -> None:
        compact_parquet_writer(self.batches[end_offset]).parquet(
            f"{self._pending.uri}/{_BATCH_PREFIX}{end_offset}"
        )

    def deliver_next(self) -> None:
        if self.batches:
            end_offset = min(self.batches)
            (self._pending / f"{_BATCH_PREFIX}{end_offset}").move_to(
                self._inbox / f"{_BATCH_PREFIX}{end_offset}"
            )
            del self.batches[end_offset]

    def stream(self) -> DataFrame:
        return read_parquet_stream(
            self._table.sparkSession, self._inbox.uri, self._table.schema
        )

    def _require_delivered(self, df: DataFrame) -> None:
        delivered = df.sparkSession.read.schema(df.schema).parquet(
            self._inbox.uri, recursiveFileLookup=True
        )
        if df.count() > delivered.count():
            raise ValueError(
                f"Rows were added among those that {self._inbox.uri} already has; use a new target."
            )
