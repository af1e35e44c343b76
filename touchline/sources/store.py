"""A versioned store of Parquet tables with atomic multi-table commits.

Overwriting tables in place leaves a partially updated warehouse when a job fails, and cannot rewrite
a table that the same job reads. Instead, jobs *stage* their output in new folders and then *publish*
a small manifest that lists the folders of every table. Existing files are never modified or deleted.
"""

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.numeric import decade
from touchline.runtime import compact_parquet_writer, run_in_parallel, scratch_folder
from touchline.sources.files import Location

# Earlier years have few rows, so they are partitioned by decade to avoid small files.
FIRST_SINGLE_YEAR = 2000


def get_folder_years(folder: str) -> range | None:
    """Return the years that a partition folder covers, or ``None`` if it is not a year partition."""
    if year_match := re.search(r"/from_year=(-?\d+)$", folder):
        start_year = int(year_match[1])
        return range(
            start_year, start_year + (1 if start_year >= FIRST_SINGLE_YEAR else 10)
        )
    return None


def collect_distinct_years(df: DataFrame, date_col: str) -> set[int]:
    """Collect the distinct years of a date column. Their number is bounded, so this is safe on the driver."""
    return {year for (year,) in df.select(F.year(date_col)).distinct().collect()}


def fold(
    df: DataFrame, keys: Sequence[str], merge_exprs: Mapping[str, str]
) -> DataFrame:
    """Merge rows into one per key, using a SQL aggregate expression for each non-key column."""
    return df.groupBy(*keys).agg(
        *(F.expr(expr).alias(column) for column, expr in merge_exprs.items())
    )


@dataclass(frozen=True)
class Table:
    """The schema of a table and the Parquet folders that hold its rows.

    Upsert tables are merge-on-read: rows are grouped by ``keys`` and aggregated with ``merge``.
    """

    schema: str
    folders: list[str]
    keys: Sequence[str] = ()
    merge: Mapping[str, str] = field(default_factory=dict)

    def __add__(self, other: "Table") -> "Table":
        return replace(self, folders=self.folders + other.folders)

    def __sub__(self, other: "Table") -> "Table":
        return replace(
            self,
            folders=[folder for folder in self.folders if folder not in other.folders],
        )

    def of_years(self, years: Collection[int]) -> "Table":
        """Prune the partitions that cannot contain any of the given years."""
        year_set = set(years)
        spans = {folder: get_folder_years(folder) for folder in self.folders}
        return replace(
            self,
            folders=[
                folder
                for folder, span in spans.items()
                if not span or year_set & set(span)
            ],
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            fold(self.read_unfolded(spark), self.keys, self.merge)
            if self.keys
            else self.read_unfolded(spark)
        )

    def read_unfolded(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*self.folders)


class Store:
    """A snapshot of the tables under ``root``, as of when this instance was opened or last published.

    Without a ``root``, tables are written to scratch space that lasts as long as the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or scratch_folder(spark, "target"))
        self._manifests = self.root / "_manifests"
        manifest_names = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        manifest = (
            json.loads((self._manifests / manifest_names[-1]).read_text())
            if manifest_names
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.last_batch: int = manifest.get("last_batch", -1)
        self.tables = {
            name: self._from_entry(entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise LookupError(
                f"No table {name!r} has been published in {self.root.uri}"
            )
        return self.tables[name].read(self.spark)

    def stage(
        self,
        name: str,
        df: DataFrame,
        date_col: str | None = None,
        in_date_order: bool = False,
    ) -> Table:
        """Write ``df`` to a new folder that is not visible to readers until it is published.

        With a ``date_col``, the output is partitioned by year (by decade for early years) and each file is
        sorted by date. A rebalance shuffle splits large years; set ``in_date_order`` to skip it for ordered input.
        """
        folder = (
            f"{self.root.uri}/{name}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        )
        schema = df.schema.toNullable().toDDL()
        if date_col is None:
            compact_parquet_writer(df).parquet(folder)
            return Table(schema, [folder])
        year_expr = f"year({date_col})"
        start_year = F.when(
            F.expr(year_expr) < FIRST_SINGLE_YEAR, decade(year_expr)
        ).otherwise(F.expr(year_expr))
        with_year = df.withColumn("from_year", start_year)
        clustered = (
            with_year if in_date_order else with_year.hint("rebalance", "from_year")
        )
        compact_parquet_writer(
            clustered.sortWithinPartitions("from_year", date_col)
        ).partitionBy("from_year").parquet(folder)
        return Table(schema, self._year_folders(folder))

    def stage_all(
        self,
        tables: Mapping[str, DataFrame],
        date_cols: Mapping[str, str] | None = None,
        in_date_order: bool = False,
    ) -> dict[str, Table]:
        """Stage independent tables concurrently, partitioning those listed in ``date_cols`` by year."""
        date_cols = date_cols or {}
        writes = [
            partial(self.stage, name, df, date_cols.get(name), in_date_order)
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_in_parallel(self.spark, *writes)))

    def extended(self, name: str, staged: Table) -> Table:
        """Return the table with the staged rows appended, without rewriting its existing files."""
        return self.tables[name] + staged if name in self.tables else staged

    def publish(self, changed: Mapping[str, Table], batch: int | None = None) -> None:
        """Atomically replace the ``changed`` tables, leaving the others as they are.

        Streaming queries pass their ``batch`` ID, which is recorded as ``last_batch``. Raises
        ``FileExistsError`` if another writer has published since this store was opened.
        """
        tables = {**self.tables, **changed}
        version = self.version + 1
        last_batch = self.last_batch if batch is None else batch
        manifest = {
            "version": version,
            "last_batch": last_batch,
            "tables": {name: self._to_entry(table) for name, table in tables.items()},
        }
        (self._manifests / f"{version:010d}.json").create_text(
            json.dumps(manifest, indent=1)
        )
        self.version, self.last_batch, self.tables = version, last_batch, tables

    def overwrite(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage and atomically publish the given tables, replacing existing tables with the same names."""
        self.publish(self.stage_all(tables))

    def superseded_folders(self) -> list[str]:
        """List the folders used only by earlier versions or aborted runs, for a retention policy to clean up."""
        in_use = {folder for table in self.tables.values() for folder in table.folders}
        staged = [
            f"{self.root.uri}/{name}/{folder}"
            for name in self.tables
            for folder in (self.root / name).names()
            if folder < f"{self.version + 1:06d}"
        ]
        return sorted(
            {
                path
                for folder in staged
                for path in self._year_folders(folder) or [folder]
            }
            - in_use
        )

    def _year_folders(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in Location(self.spark, folder).names()
            if name.startswith("from_year=")
        ]

    def _to_entry(self, table: Table) -> dict:
        """Build a manifest entry. Paths under the root are relative, so the store can be moved or copied."""
        return asdict(table) | {
            "folders": [uri.removeprefix(f"{self.root.uri}/") for uri in table.folders]
        }

    def _from_entry(self, entry: dict) -> Table:
        folders = [
            path if ":" in path else f"{self.root.uri}/{path}"
            for path in entry["folders"]
        ]
        return Table(**entry | {"folders": folders})
