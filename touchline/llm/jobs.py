"""Job entry points that run the operators on the ``documents``, ``labels`` and ``benchmark`` tables in a data directory.

Jobs that write files accept a ``target`` directory. If it is omitted, they write to a temporary directory
that lasts for the lifetime of the Spark application. Vocabulary files are loaded from ``tokenizer_dir``,
which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import byte_pairs, sharding, token_files
from touchline.llm.boilerplate import BoilerplateRule, remove_boilerplate
from touchline.llm.decontamination import LeakRule, flag_leaks
from touchline.llm.documents import read_documents
from touchline.llm.files import get_tokenizer_path
from touchline.llm.language_model import ModelOptions, score_texts, train_language_model
from touchline.llm.license_templates import TEMPLATES
from touchline.llm.licenses import read_templates, scan_licenses
from touchline.llm.minhash import SimilarityRule
from touchline.llm.quality import QualityRule, assess_quality
from touchline.llm.similarity_join import compute_similarity_classes
from touchline.llm.toxicity import TrainingOptions, score_toxicity, train_toxicity
from touchline.runtime import scratch_folder
from touchline.sources.tables import table_path


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: ModelOptions = ModelOptions(),
) -> DataFrame:
    """Train a trigram model with one seventh of the corpus held out, then score every document."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = train_language_model(
        docs.filter(~held_out),
        target or scratch_folder(spark, "language-model"),
        options,
    )
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Flag whether each document contains a benchmark item, and locate the closest match."""
    return flag_leaks(
        read_documents(spark, data_dir),
        spark.read.parquet(table_path(data_dir, "benchmark")),
        rule,
    )


def adaptive_quality(
    spark: SparkSession, data_dir: str, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Compute each document's quality metrics and check them against typical ranges for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = assess_quality(read_documents(spark, data_dir), rule)
    return assessed.select(
        "doc_id", *count_columns, "base_failed", "kept", "out_of_range"
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    shards: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Write the documents in random order to equal-length shards, and return each document's shard and position."""
    output_dir = target or scratch_folder(spark, "shards")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.write_shuffled(
        read_documents(spark, data_dir), output_dir, shards, seed
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_scan(
    spark: SparkSession,
    data_dir: str,
    min_dice: float = 0.8,
    template_dir: str | None = None,
) -> DataFrame:
    """Detect license texts and notices in each document; ``template_dir`` supplies additional templates."""
    extra_templates = read_templates(spark, template_dir) if template_dir else []
    return scan_licenses(
        read_documents(spark, data_dir), min_dice, [*TEMPLATES, *extra_templates]
    )


def site_boilerplate(
    spark: SparkSession, data_dir: str, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Remove boilerplate lines repeated across a host's documents, using the ``source`` column as the host."""
    return remove_boilerplate(read_documents(spark, data_dir), F.col("source"), rule)


def sentence_toxicity(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.3,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Score every document for toxicity and locate the offending sentences; a quarter of the labels is held out."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4)
    model = train_toxicity(
        docs,
        spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out),
        options,
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scored = score_toxicity(docs, model, threshold)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "offending"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with BPE, and return SHA-256 digests of the token IDs and decoded bytes."""
    vocabulary = byte_pairs.load_default_vocabulary(tokenizer_dir)
    return byte_pairs.encode_texts(
        read_documents(spark, data_dir), vocabulary, decode_again=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write binary token files, read them back, and return each document's offset, token count and checksum."""
    output_dir = target or scratch_folder(spark, "tokens")
    tokenizer_file = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_token_files(
        read_documents(spark, data_dir), tokenizer_file, output_dir, end_id
    )
    stored_tokens = token_files.read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster exact and near-duplicate documents, and count each document's matches."""
    return compute_similarity_classes(read_documents(spark, data_dir), rule)


def _is_held_out(folds: int) -> Column:
    """Flag about one in ``folds`` documents as held out, based on the CRC32 of the ID. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
