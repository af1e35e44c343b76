"""Read the Parquet tables in a data folder: the raw inputs or the four warehouse tables.

Each table is stored as ``<name>.parquet``, which may be a single file or a folder of files.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.config import DateWindow
from touchline.functions.numeric import in_window
from touchline.schemas import FACT_DATES, WAREHOUSE_TABLES, RawLayout, TableSpec
from touchline.sources.store import Store, Table


@dataclass(frozen=True)
class Warehouse:
    """The two dimensions and the two fact tables."""

    countries: DataFrame
    tournaments: DataFrame
    matches: DataFrame
    ratings: DataFrame

    @classmethod
    def assemble(cls, read: Callable[[TableSpec], DataFrame]) -> "Warehouse":
        return cls(**{spec.name: read(spec) for spec in WAREHOUSE_TABLES})

    def table(self, spec: TableSpec) -> DataFrame:
        return getattr(self, spec.name)

    def register_views(self) -> None:
        """Register each table as a temporary view with the same name, for use in ``spark.sql``."""
        for spec in WAREHOUSE_TABLES:
            self.table(spec).createOrReplaceTempView(spec.name)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def raw_path(data_dir: str, layout: RawLayout) -> str:
    return table_path(data_dir, f"raw_{layout.source}")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, layout: RawLayout) -> DataFrame:
    """Read ``raw_results`` or ``raw_ratings`` from a data folder."""
    return spark.read.schema(layout.schema).parquet(raw_path(data_dir, layout))


def _has_warehouse_tables(store: Store) -> bool:
    return all(spec.name in store.tables for spec in WAREHOUSE_TABLES)


def _locate_warehouse_tables(
    spark: SparkSession, data_dir: str, window: DateWindow | None = None
) -> dict[str, Table]:
    """Locate the warehouse tables published in ``data_dir``, falling back to plain ``stored_`` tables."""
    store = Store(spark, data_dir)
    if _has_warehouse_tables(store):
        tables = {spec.name: store.tables[spec.name] for spec in WAREHOUSE_TABLES}
        return (
            {name: table.of_years(window.years) for name, table in tables.items()}
            if window
            else tables
        )
    return {
        spec.name: Table(
            spec.schema, [table_path(store.root.uri, f"stored_{spec.name}")]
        )
        for spec in WAREHOUSE_TABLES
    }


def read_stored(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    window: DateWindow | None = None,
) -> DataFrame:
    """Read one warehouse table from ``data_dir``, optionally filtering a fact table to a date window."""
    df = _locate_warehouse_tables(spark, data_dir, window)[spec.name].read(spark)
    return df.filter(in_window(spec.date, window)) if window else df


def open_warehouse(
    spark: SparkSession, data_dir: str, window: DateWindow | None = None
) -> Warehouse:
    """Open a consistent snapshot of a warehouse; later loads don't affect the returned tables.

    Reports that filter facts by date can pass their ``window`` for partition pruning, which also avoids
    listing the folders of other years. The caller must still filter the rows.
    """
    tables = _locate_warehouse_tables(spark, data_dir, window)
    return Warehouse.assemble(lambda spec: tables[spec.name].read(spark))


def open_working_copy(
    spark: SparkSession, data_dir: str, target: str | None, shallow_clone: bool = False
) -> Store:
    """Open ``target`` for writing, initialising a new target with a copy of the warehouse in ``data_dir``.

    With ``shallow_clone``, the source files are referenced instead of copied. The target never writes to
    them, but they must remain in place and unchanged.
    """
    store = Store(spark, target)
    if not _has_warehouse_tables(store):
        tables = _locate_warehouse_tables(spark, data_dir)
        if not shallow_clone:
            # Skip the shuffle: each task writes at most one file per year from its split, regardless of row order.
            dfs = {name: table.read(spark) for name, table in tables.items()}
            tables = store.stage_all(dfs, FACT_DATES, in_date_order=True)
        store.publish(tables)
    return store
