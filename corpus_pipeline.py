"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes a SparkSession, the output of the previous stage, and the data directory containing
the ``labels`` and ``benchmark`` tables. All but the last preserve the input schema, including extra
columns. Input rows with null or empty text are retained, and empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.boilerplate import remove_boilerplate
from touchline.llm.byte_pairs import load_default_vocabulary, encode_texts
from touchline.llm.decontamination import drop_leaks
from touchline.llm.documents import read_documents, materialize_and_free_shuffle
from touchline.llm.similarity_join import drop_near_duplicates
from touchline.llm.toxicity import drop_toxic, train_toxicity
from touchline.runtime import ScratchScope
from touchline.sources.tables import table_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the rows it predicts as toxic."""
    return drop_toxic(
        docs, train_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    )


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, update ``n_chars``, and drop boilerplate-only documents."""
    # Temporarily rename any existing n_lines_removed column so it cannot collide with the operator's output.
    temp_col = f"spare_{uuid.uuid4().hex}"
    has_removed_lines = F.col("n_lines_removed") > 0
    return (
        remove_boilerplate(
            docs.withColumnRenamed("n_lines_removed", temp_col), F.col("source")
        )
        .filter(~has_removed_lines | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
        .drop("n_lines_removed")
        .withColumnRenamed(temp_col, "n_lines_removed")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including duplicate rows, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def reject_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and a ``decoded_sha256`` round-trip checksum."""
    encoded_df = encode_texts(docs, load_default_vocabulary(), decode_again=True)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "ids", n_tokens, F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", cut_boilerplate),
    ("near_duplicates", keep_one_copy),
    ("decontamination", reject_benchmark_leaks),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to shared Parquet and then freeing the previous one."""
    docs = read_documents(spark, sf_dir)
    previous_scope = ScratchScope()
    for name, stage in STAGES:
        with ScratchScope() as current_scope:
            docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir), name)
        previous_scope.clear()
        previous_scope = current_scope
    return docs
