"""Exactly-once streaming sink that appends or upserts to published tables."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.sieve import split_by_bloom_filter
from touchline.runtime import ScratchScope
from touchline.sources.files import Location
from touchline.sources.store import Store, Table, fold, get_folder_years

MAX_FOLDERS = 16

# Stages one micro-batch's output and returns the new version of each table it changes.
BatchWriter = Callable[[Store, DataFrame], Mapping[str, Table]]


def write_batches(
    stream_df: DataFrame,
    target: str,
    write_batch: BatchWriter,
    every: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query, checkpointed in ``target``, that publishes the tables ``write_batch`` stages for each batch.

    ``every`` is the trigger interval, such as ``"1 minute"``; without it, the query processes the
    available data and stops. The batch ID is published with the tables, so a batch replayed after a
    failure is skipped. ``state_partitions`` sets the number of state store partitions, which is fixed
    when the query first starts. Setting it runs the query in an isolated session, so ``spark.streams``
    doesn't list it.
    """
    store = Store(stream_df.sparkSession, target)
    checkpoint = store.root / "_checkpoint"
    if store.last_batch >= 0 and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint.uri} is gone, so it is unknown which rows the tables hold."
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_batch:
            with ScratchScope() as scratch:
                store.publish(write_batch(store, batch_df), batch=batch_id)
            scratch.clear()
        else:
            # Evaluate the replayed batch: a stateful query commits its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    if state_partitions:
        stream_df = _with_isolated_session(
            stream_df, {"spark.sql.shuffle.partitions": str(state_partitions)}
        )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.uri
    )
    return writer.foreachBatch(publish_batch).trigger(**trigger).start()


def _with_isolated_session(
    stream_df: DataFrame, conf_overrides: Mapping[str, str]
) -> DataFrame:
    """Rebind a stream to a copy of its session, so ``conf_overrides`` doesn't affect other queries."""
    shared_session = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = shared_session.newSession()
    for key, value in {
        **shared_session.conf.getAll,
        **conf_overrides,
    }.items() - isolated_session.conf.getAll.items():
        try:
            isolated_session.conf.set(key, value)
        except AnalysisException as exc:
            # A second ``getOrCreate`` can leave application-level configs in a session; these can't be set at runtime.
            if exc.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{shared_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view_name)


def append(
    store: Store, table_name: str, df: DataFrame, date_col: str | None = None
) -> dict[str, Table]:
    """Stage ``df`` as an append to a table and return the new table version for publishing."""
    return {
        table_name: compact_if_needed(
            store,
            table_name,
            store.extended(table_name, store.stage(table_name, df, date_col)),
            date_col,
        )
    }


def compact_if_needed(
    store: Store,
    table_name: str,
    table: Table,
    date_col: str | None = None,
    max_folders: int = MAX_FOLDERS,
) -> Table:
    """Compact the newest folders when a table, or one of its year partitions, exceeds ``max_folders``.

    An older folder is included only if it is at most twice the combined size of the newer ones, so old
    rows are rarely rewritten.
    """
    folders_by_year = defaultdict(list)
    folders_to_compact = []
    for folder in table.folders:
        folders_by_year[get_folder_years(folder)].append(folder)
    for folders in (
        folders for folders in folders_by_year.values() if len(folders) > max_folders
    ):
        sizes = [Location(store.spark, folder).size() for folder in folders]
        start_index = len(sizes) - 2
        while start_index > 0 and sizes[start_index - 1] <= 2 * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        folders_to_compact += folders[start_index:]
    compaction_input = replace(table, folders=folders_to_compact)
    return (
        table
        - compaction_input
        + store.stage(table_name, compaction_input.read(store.spark), date_col)
        if folders_to_compact
        else table
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per ``keys``. Upsert cost scales with batch size, not table size.

    Each batch is appended, partitioned by the year of the ``date`` key column if set. Reads and
    compaction merge the rows for each key using the SQL aggregates in ``merge``, which must be
    commutative and associative. If ``seldom_repeated`` names a mostly unique key column, reads shuffle
    only that column and the rows that may have duplicate values in it. The other rows skip the
    aggregation, so ``merge`` must then leave a single row unchanged.
    """

    name: str
    keys: Sequence[str]
    merge: Mapping[str, str]
    date: str | None = None
    max_folders: int = MAX_FOLDERS
    seldom_repeated: str | None = None

    def fold(self, df: DataFrame) -> DataFrame:
        return fold(df, self.keys, self.merge)

    def read(self, store: Store) -> DataFrame:
        if self.seldom_repeated is None or self.name not in store.tables:
            return store.read(self.name)
        unmerged_df = store.tables[self.name].read_unfolded(store.spark)
        possible_duplicates_df, unique_df = split_by_bloom_filter(
            unmerged_df,
            unmerged_df.groupBy(self.seldom_repeated)
            .count()
            .filter("count > 1")
            .drop("count"),
        )
        return self.fold(possible_duplicates_df).unionByName(unique_df)

    def upsert(
        self, store: Store, updates_df: DataFrame, in_date_order: bool = False
    ) -> dict[str, Table]:
        """Stage ``updates_df`` and return the new table version for publishing."""
        staged_updates = store.stage(
            self.name,
            updates_df.select(*self.keys, *self.merge),
            self.date,
            in_date_order,
        )
        table = replace(
            store.extended(self.name, staged_updates), keys=self.keys, merge=self.merge
        )
        return {
            self.name: compact_if_needed(
                store, self.name, table, self.date, self.max_folders
            )
        }
