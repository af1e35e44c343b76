"""Document loading and DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.runtime import materialize, session_settings
from touchline.sources.files import Location
from touchline.sources.tables import table_path

_MAX_REPARTITION_BYTES = 256 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``. A small table with few files is repartitioned to avoid leaving most cores idle."""
    path = table_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        2 * len(docs.inputFiles()) <= parallelism
        and Location(spark, path).size() <= _MAX_REPARTITION_BYTES
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only the columns an operator reads, to avoid name collisions with its internal columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text(), *extra_cols
    )


def left_join_to_doc_ids(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join each distinct ``doc_id``, including null, to ``results``, which has at most one row per ID."""
    doc_ids = select_id_and_text(docs).select("doc_id").distinct()
    renamed_results = results.withColumnRenamed("doc_id", "found_id")
    return doc_ids.join(renamed_results, F.expr("doc_id <=> found_id"), "left").drop(
        "found_id"
    )


def exclude_doc_ids(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_id`` is in ``exclusions``, using a null-safe anti join."""
    doc_ids = materialize(exclusions.select("doc_id"), "unwanted")
    return docs.alias("docs").join(
        doc_ids.alias("listed"), F.expr("docs.doc_id <=> listed.doc_id"), "left_anti"
    )


def materialize_and_free_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files, which Spark would otherwise retain."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label)


def require_empty_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the full URI of an output directory; raises ``FileExistsError`` if it is not empty."""
    location = Location(spark, output_dir)
    if location.names():
        raise FileExistsError(location.uri)
    return location.uri
