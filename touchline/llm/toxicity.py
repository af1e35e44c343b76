"""Sentence-level toxicity scoring with a model trained on document-level labels.

Sentences are the instances of a noisy-or model (see ``noisy_or``). Their features are words and word
prefixes (stems), which generalize to word forms not seen in training. A word is a case-insensitive run of
letters and digits. A sentence ends at a line feed, or at ``.``, ``!`` or ``?`` followed by
whitespace. There is no blocklist: the model learns only from the labels.
"""

import math
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import noisy_or
from touchline.llm.documents import (
    select_id_and_text,
    materialize_and_free_shuffle,
    sanitized_text,
)
from touchline.llm.tasks import Batches, map_partitions, ship_package, iter_text_chunks
from touchline.llm.words import (
    LETTER_OR_DIGIT,
    NON_WHITESPACE,
    Spans,
    TextBuffer,
    byte_class,
    normalize_texts,
    mix64,
)

PREDICTION_TYPE = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"

_STEM_BYTES = (4, 5, 6, 7)
_LONG_SENTENCE_WORDS = 20
_NO_FEATURE = 0
_STOPS = byte_class(b".!?")
_LINE_FEED = byte_class(b"\n")
_DOCUMENT_OVERHEAD_BYTES = 1024


@dataclass(frozen=True)
class TrainingOptions:
    """Hyperparameters for training a toxicity model.

    Training runs in a single task on a stratified sample of whole documents: at most ``sample_bytes`` of
    text per class (plus one document), drawn in a deterministic pseudo-random order and reweighted to the
    true class proportions. A feature is selected if it is overrepresented in toxic documents with a
    log-likelihood ratio of at least ``min_evidence``. ``penalty`` is the L1 penalty at that threshold. It
    falls with the square of the ratio, so one well-supported feature is preferred to several spurious ones.
    """

    sample_bytes: int = 16 << 20
    min_evidence: float = 4.0
    penalty: float = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted noisy-or parameters. The number of hashed features is bounded by the training sample size."""

    features: np.ndarray
    weights: np.ndarray
    dilution: float
    bias: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, options: TrainingOptions = TrainingOptions()
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null labels and null ids are ignored, and conflicting labels resolve to 1. If there are no toxic
    examples, the model scores every text 0.
    """
    sample = _sample_training_docs(
        select_id_and_text(docs), labels, options.sample_bytes
    )
    single_partition = sample.repartition(1).sortWithinPartitions("doc_id")
    schema = "features array<long>, weights array<double>, dilution double, bias double"
    model_rows = map_partitions(
        single_partition, partial(_fit_model, options), schema
    ).collect()
    features, weights, dilution, bias = (
        model_rows[0] if model_rows else ([], [], 0.0, -math.inf)
    )
    return ToxicityModel(
        np.array(features, np.int64), np.array(weights, float), dilution, bias
    )


def predict_toxicity(
    spark: SparkSession, model: ToxicityModel, threshold: float = 0.3
) -> Column:
    """Return a ``PREDICTION_TYPE`` column with the toxicity probability and offending sentences of ``text``.

    For a text scoring at least ``threshold``, the top-scoring sentence and all others that reach the threshold
    are reported as character offsets from first word to last. A text that is null or has no words scores 0.
    """
    ship_package(spark.sparkContext)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION_TYPE)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _predict_batch(broadcast_model, threshold, chunk["text"])
                for chunk in chunks
            ]
        )

    return predict(sanitized_text())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``offending`` for every row, regardless of id. See ``predict_toxicity``."""
    prediction = predict_toxicity(docs.sparkSession, model, threshold)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return docs.where(
        predict_toxicity(docs.sparkSession, model, threshold)["score"] < threshold
    )


def _sample_training_docs(
    texts: DataFrame, labels: DataFrame, sample_bytes: int
) -> DataFrame:
    """Return a stratified sample with ``doc_id``, ``text``, ``toxic`` and ``population`` (the full class size)."""
    doc_labels = labels.where(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    hashed_docs = texts.withColumn("draw", F.xxhash64("doc_id", "text"))
    sizes = hashed_docs.select(
        "doc_id",
        "draw",
        (F.octet_length("text") + _DOCUMENT_OVERHEAD_BYTES).alias("size"),
    )
    labelled = materialize_and_free_shuffle(
        sizes.join(doc_labels, "doc_id").distinct(), "labelled"
    )
    class_counts = dict(labelled.groupBy("toxic").count().collect())

    # The per-document overhead caps the number of rows in the running sum and in the broadcast.
    max_docs = sample_bytes // _DOCUMENT_OVERHEAD_BYTES + 1
    preceding_bytes = F.sum("size").over(Window.orderBy("draw")) - F.col("size")
    clean, toxic = (
        labelled.where(F.col("toxic") == label)
        .orderBy("draw")
        .limit(max_docs)
        .select(
            "doc_id",
            "draw",
            "toxic",
            preceding_bytes.alias("spent"),
            F.lit(class_counts.get(label, 0)).alias("population"),
        )
        for label in (0, 1)
    )
    sampled_keys = clean.union(toxic).where(F.col("spent") < sample_bytes)
    sample = hashed_docs.join(F.broadcast(sampled_keys), ["doc_id", "draw"])
    return sample.select("doc_id", "text", "toxic", "population").distinct()


@dataclass(frozen=True)
class _Sentences:
    """Words grouped into sentences. ``features`` has one row per distinct word; ``kinds`` maps words to rows."""

    words: Spans
    firsts: np.ndarray
    kinds: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "_Sentences":
        texts = TextBuffer(normalize_texts(column))
        words = texts.words(LETTER_OR_DIGIT)
        terminators = np.flatnonzero(texts.marks(_STOPS))
        sentence_ends = np.append(
            terminators[~texts.marks(NON_WHITESPACE)[terminators + 1]],
            np.flatnonzero(texts.marks(_LINE_FEED)),
        )

        word_codes, hashes = pd.factorize(words.hashes)
        representatives = np.empty(len(hashes), np.int64)
        representatives[word_codes] = np.arange(len(word_codes))
        starts = words.starts[representatives]
        lengths = words.ends[representatives] - words.starts[representatives]
        stems = [
            np.where(lengths > size, mix64(texts.load(starts, size)), _NO_FEATURE)
            for size in _STEM_BYTES
        ]
        return cls(
            words,
            words.group_starts(sentence_ends),
            word_codes,
            np.stack([hashes, *stems], axis=1).view(np.int64),
        )

    @property
    def owners(self) -> np.ndarray:
        """Index of the text that contains each sentence."""
        return self.words.owners[self.firsts]

    @property
    def log_sizes(self) -> np.ndarray:
        """Log-scaled word count of each text, which varies little below the length of one long sentence."""
        return np.log1p(np.diff(self.words.bounds) / _LONG_SENTENCE_WORDS)

    def feature_numbers(self, vocabulary: pd.Index) -> np.ndarray:
        """Map ``features`` to their indices in ``vocabulary``, or to -1 if absent."""
        return vocabulary.get_indexer(self.features.reshape(-1)).reshape(
            self.features.shape
        )


def _fit_model(options: TrainingOptions, batches: Batches) -> Batches:
    chunks = list(iter_text_chunks(batches))
    if not any(chunk["toxic"].to_numpy().any() for chunk in chunks):
        return
    features, evidence = _select_features(chunks, options.min_evidence)
    penalties = options.penalty * (options.min_evidence / evidence) ** 2
    weights, dilution, bias = noisy_or.fit(
        _build_bags(chunks, pd.Index(features)), np.log1p(evidence), penalties
    )
    model = ToxicityModel(features[weights > 0], weights[weights > 0], dilution, bias)
    yield pa.RecordBatch.from_pylist([asdict(model)])


def _select_features(
    chunks: list[pa.RecordBatch], min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic documents and their log-likelihood ratios.

    Each word counts once per document, so a stem counts once per distinct word form in that document.
    """
    chunk_counts = []
    for chunk in chunks:
        sentences = _Sentences.of(chunk["text"])
        feature_codes, features = pd.factorize(sentences.features.reshape(-1))
        word_codes, doc_indices = np.divmod(
            pd.unique(sentences.kinds * len(chunk) + sentences.words.owners), len(chunk)
        )
        frequencies = {
            "all": np.bincount(word_codes),
            "toxic": np.bincount(word_codes, chunk["toxic"].to_numpy()[doc_indices]),
        }
        frequencies = {
            name: np.bincount(feature_codes, np.repeat(counts, 1 + len(_STEM_BYTES)))
            for name, counts in frequencies.items()
        }
        chunk_counts.append(pd.DataFrame(frequencies, features).astype(np.int32))
    feature_counts = (
        pd.concat(chunk_counts)
        .groupby(level=0)
        .sum()
        .drop(_NO_FEATURE, errors="ignore")
    )

    base_rate = (feature_counts["toxic"].sum() + 1) / (feature_counts["all"].sum() + 2)
    feature_counts = feature_counts[
        feature_counts["toxic"] > base_rate * feature_counts["all"]
    ]
    total = feature_counts["all"].to_numpy()
    toxic = feature_counts["toxic"].to_numpy()
    clean = total - toxic
    evidence = toxic * np.log(toxic / total / base_rate) + clean * np.log(
        np.maximum(clean, 1) / total / (1 - base_rate)
    )
    return (
        feature_counts.index.to_numpy()[evidence >= min_evidence],
        evidence[evidence >= min_evidence],
    )


def _build_bags(chunks: list[pa.RecordBatch], vocabulary: pd.Index) -> noisy_or.Bags:
    """Build one instance per sentence with a known feature, plus one per document for its remaining sentences."""
    hit_sentences = []
    hit_features = []
    sentence_docs = []
    log_sizes = []
    n_sentences = 0
    n_docs = 0
    for chunk in chunks:
        sentences = _Sentences.of(chunk["text"])
        feature_indices = sentences.feature_numbers(vocabulary)[sentences.kinds]
        word_indices, column_indices = np.nonzero(feature_indices >= 0)
        hit_sentences.append(
            n_sentences + np.searchsorted(sentences.firsts, word_indices, "right") - 1
        )
        hit_features.append(feature_indices[word_indices, column_indices])
        sentence_docs.append(n_docs + sentences.owners)
        log_sizes.append(sentences.log_sizes)
        n_sentences = n_sentences + len(sentences.firsts)
        n_docs = n_docs + len(chunk)

    matched_sentences, instances = np.unique(
        np.concatenate(hit_sentences), return_inverse=True
    )
    doc_indices = np.concatenate(sentence_docs)
    unmatched_counts = np.bincount(
        np.delete(doc_indices, matched_sentences), minlength=n_docs
    )
    sample = pa.Table.from_batches(chunks)
    labels = sample["toxic"].to_numpy()
    sample_weights = sample["population"].to_numpy() / np.bincount(labels)[labels]
    return noisy_or.Bags(
        instances=instances,
        features=np.concatenate(hit_features),
        owners=np.append(doc_indices[matched_sentences], np.arange(n_docs)),
        repeats=np.append(np.ones(len(matched_sentences)), unmatched_counts),
        labels=labels == 1,
        weights=sample_weights / sample_weights.min(),
        log_sizes=np.concatenate(log_sizes),
    )


def _predict_batch(
    broadcast_model: Broadcast, threshold: float, texts: pa.Array
) -> pa.StructArray:
    model = broadcast_model.value
    sentences = _Sentences.of(texts)
    word_weights = np.append(model.weights, 0)[
        sentences.feature_numbers(pd.Index(model.features))
    ].sum(axis=1)
    doc_indices = sentences.owners
    biases = model.bias - model.dilution * sentences.log_sizes
    hazards = noisy_or.logits_to_hazards(
        biases[doc_indices]
        + np.add.reduceat(word_weights[sentences.kinds], sentences.firsts)
    )
    sentence_scores = noisy_or.hazard_to_probability(hazards)
    doc_scores = noisy_or.hazard_to_probability(
        np.bincount(doc_indices, hazards, len(texts)).astype(float)
    )

    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_indices, sentence_scores)
    flagged = np.flatnonzero(
        (doc_scores[doc_indices] >= threshold)
        & (sentence_scores >= np.minimum(max_scores[doc_indices], threshold))
    )
    last_words = np.append(sentences.firsts[1:], len(sentences.kinds)) - 1
    starts, ends = sentences.words.character_spans(
        sentences.firsts[flagged], last_words[flagged]
    )
    spans = pa.StructArray.from_arrays(
        [starts, ends, sentence_scores[flagged]], ["start", "end", "score"]
    )
    offending = pa.ListArray.from_arrays(
        np.searchsorted(doc_indices[flagged], np.arange(len(texts) + 1)), spans
    )
    return pa.StructArray.from_arrays([doc_scores, offending], ["score", "offending"])
