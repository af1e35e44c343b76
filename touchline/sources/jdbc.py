"""Read and write the warehouse in a relational database over JDBC."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from touchline.config import MAX_NAME_LENGTH
from touchline.runtime import run_in_parallel, is_single_process
from touchline.schemas import DIMENSIONS, FACTS, WAREHOUSE_TABLES, TableSpec
from touchline.sources.tables import Warehouse

URL_SETTING = "spark.touchline.database.url"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections per table.

    Tables are stored in ``schema``, which is created if missing and defaults to the connection's schema.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000
    schema: str | None = None

    def __post_init__(self) -> None:
        if self.schema is not None and not self.schema.isidentifier():
            raise ValueError(f"{self.schema!r} is not a plain name for a schema")

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")


def default_database(spark: SparkSession, name: str = "touchline") -> Database:
    """Return the database configured by ``spark.touchline.database.url``.

    If it is unset, a local session falls back to the in-memory database ``name`` in Spark's bundled Derby.
    That database is visible only to this process, so it is meant for experimentation and rejected on a cluster.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(url)
    if not is_single_process(spark):
        raise RuntimeError(
            f"Pass a database, or set {URL_SETTING} to one that all executors can reach."
        )
    system_properties = spark._jvm.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    system_properties.putIfAbsent("derby.storage.pageCacheSize", "20000")
    # More writers would only contend for the same index pages.
    return Database(f"jdbc:derby:memory:{name};create=true", connections=2)


def write_warehouse(warehouse: Warehouse, database: Database) -> None:
    """Atomically replace the four warehouse tables, leaving the existing ones unchanged on failure.

    Data is loaded into staging tables, dimensions first. A single transaction then drops the old tables,
    renames the staging tables and adds the foreign keys, so the database must support transactional DDL.
    """
    spark = warehouse.matches.sparkSession
    run_id = uuid.uuid4().hex[:12]
    staging_names = {spec.name: f"{spec.name}_{run_id}" for spec in WAREHOUSE_TABLES}
    with _transaction(spark, database) as connection:
        if database.schema and database.schema.lower() not in _schema_names(connection):
            _execute(connection, f"CREATE SCHEMA {database.schema}")
        for spec in WAREHOUSE_TABLES:
            _execute(
                connection,
                f"CREATE TABLE {database.qualified(staging_names[spec.name])} ({_column_ddl(spec, database)})",
            )
    try:
        for specs in (DIMENSIONS, FACTS):
            writes = [
                partial(
                    append_rows,
                    warehouse.table(spec),
                    database,
                    staging_names[spec.name],
                )
                for spec in specs
            ]
            run_in_parallel(spark, *writes)
        with _transaction(spark, database) as connection:
            _drop_tables(connection, database, reversed(staging_names))
            _promote_staging_tables(connection, database, staging_names)
    finally:
        with _transaction(spark, database) as connection:
            _drop_tables(connection, database, staging_names.values())


def append_rows(rows: DataFrame, database: Database, table: str) -> None:
    """Append rows to a table, matching columns by name.

    Each partition is written in one transaction, so a failed task rolls back and can be retried safely.
    If a task fails just after committing, its retry violates the primary key instead of inserting duplicates.
    """
    writer = rows.write.options(
        numPartitions=database.connections, batchsize=database.batch_rows
    )
    writer.jdbc(
        database.url,
        database.qualified(table),
        mode="append",
        properties=dict(database.properties),
    )


def read_query(spark: SparkSession, database: Database, query: str) -> DataFrame:
    """Push a query down to the database. The result must be small enough to read over one connection."""
    return _jdbc_reader(spark, database).option("query", query).load()


def read_warehouse(spark: SparkSession, database: Database) -> Warehouse:
    """Read the four warehouse tables, partitioning each scan by primary key range."""

    def read_partitioned(spec: TableSpec) -> DataFrame:
        bounds_query = f"SELECT min({spec.key}) AS lowest, max({spec.key}) AS highest FROM {database.qualified(spec.name)}"
        lower_bound, upper_bound = read_query(spark, database, bounds_query).first()
        reader = _jdbc_reader(spark, database).options(
            dbtable=database.qualified(spec.name),
            partitionColumn=spec.key,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=database.connections,
        )
        return reader.load().select(*spec.columns)

    return Warehouse.assemble(read_partitioned)


def _jdbc_reader(spark: SparkSession, database: Database) -> DataFrameReader:
    options = {
        "url": database.url,
        "fetchsize": database.batch_rows,
        **database.properties,
    }
    return spark.read.format("jdbc").options(**options)


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator[JavaObject]:
    """Open a transaction on a direct JDBC connection for DDL, since Spark's writer cannot declare keys."""
    properties = spark._jvm.java.util.Properties()
    for key, value in database.properties.items():
        properties.setProperty(key, value)
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as connection:
        connection.setAutoCommit(False)
        try:
            yield connection
        except BaseException:
            connection.rollback()
            raise
        connection.commit()


def _execute(connection: JavaObject, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.execute(sql)


def _column_ddl(spec: TableSpec, database: Database) -> str:
    """Build a table's column definitions, including its NOT NULL and primary key constraints."""
    # Derby measures string length in UTF-16 code units, and one character can take two.
    text_type = f"varchar({MAX_NAME_LENGTH * (2 if database.is_derby else 1)})"
    column_defs = [
        f"{column} {text_type if dtype == 'string' else dtype}{' NOT NULL' if column in spec.required else ''}"
        for column, dtype in spec.types.items()
    ]
    return ", ".join([*column_defs, f"PRIMARY KEY ({spec.key})"])


def _promote_staging_tables(
    connection: JavaObject, database: Database, staging_names: Mapping[str, str]
) -> None:
    rename_sql = (
        "RENAME TABLE {} TO {}" if database.is_derby else "ALTER TABLE {} RENAME TO {}"
    )
    for spec in WAREHOUSE_TABLES:
        _execute(
            connection,
            rename_sql.format(database.qualified(staging_names[spec.name]), spec.name),
        )
        for column, parent in spec.references.items():
            foreign_key = f"FOREIGN KEY ({column}) REFERENCES {database.qualified(parent.name)} ({parent.key})"
            _execute(
                connection,
                f"ALTER TABLE {database.qualified(spec.name)} ADD {foreign_key}",
            )


def _drop_tables(
    connection: JavaObject, database: Database, names: Iterable[str]
) -> None:
    """Drop the named tables if they exist in the warehouse schema."""
    schema = (database.schema or connection.getSchema() or "").lower()
    existing = set()
    with closing(
        connection.getMetaData().getTables(connection.getCatalog(), None, "%", None)
    ) as result_set:
        while result_set.next():
            if (result_set.getString("TABLE_SCHEM") or "").lower() == schema:
                existing.add(result_set.getString("TABLE_NAME").lower())
    for name in names:
        if name in existing:
            _execute(connection, f"DROP TABLE {database.qualified(name)}")


def _schema_names(connection: JavaObject) -> set[str]:
    names = set()
    with closing(connection.getMetaData().getSchemas()) as result_set:
        while result_set.next():
            names.add(result_set.getString("TABLE_SCHEM").lower())
    return names
