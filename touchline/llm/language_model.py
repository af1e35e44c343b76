"""Training and scoring for a corpus-wide trigram language model stored in sharded Elias-Fano tries.

**Tokenization** splits on ASCII whitespace, lowercases A-Z and appends one end token, which also serves
as the context of a text's first word. Words are identified by 62-bit hashes.

**Smoothing** is hierarchical Dirichlet: ``P(w | h) = (c(h w) + m(h) P(w | shorter h)) / (c(h) + m(h))``,
down to add-one unigrams. For a one-word context, ``m`` is ``prior``. For a two-word context, it is the
fraction ``borrowed`` of the last word's total mass: ``m(u v) = borrowed * (c(v) + prior)``.

**Tries** store n-grams in reverse order, from a token back through its context. Each node stores the
quantized logarithm of a product: the factor by which its n-gram raises the token's probability, times
its backoff weight as the next token's context. A text's log probability is therefore the sum over the
nodes its tokens visit, and each node depends only on the counts along its own path. No n-gram is pruned.

**Sharding** scales with the corpus size. For both training and scoring, trigrams are hash-partitioned
by their last word if it is rare, by all three words if the last two are both very common, and by the
last two otherwise. This limits skew by spreading hot words and bigrams across shards. Their global
counts are stored in the *head*, two files of bounded size that every task memory-maps.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import files
from touchline.llm.documents import (
    select_id_and_text,
    materialize_and_free_shuffle,
    require_empty_output_dir,
)
from touchline.llm.ngram_trie import Trie, build_trie_levels, write_trie
from touchline.llm.packets import Packer, group_by_destination, unpack
from touchline.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    slice_by_weight,
    map_partitions,
    iter_text_chunks,
)
from touchline.llm.words import TextBuffer, combine_hashes, mix64
from touchline.runtime import ScratchScope
from touchline.sources.files import Location

STEPS_PER_LOG10 = 256

# _END_TOKEN is both the hash and the key of the end token. Every word hash has the _MIN_HASHED_KEY bit
# set. A word's key is its rank in the head, or its hash if it is not in the head.
_END_TOKEN = 0
_MIN_HASHED_KEY = 1 << 62

_PACKET_TEXT_BYTES = 6 * CHUNK_BYTES
_LOOKUP_BATCH_SIZE = 1 << 18
_TRIGRAM_COLUMNS = ("token", "previous", "before")
_TRIGRAM_SCHEMA = "shard long, token binary, previous binary, before binary"
_SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "steps")


@dataclass(frozen=True)
class ModelOptions:
    """Model settings. ``prior`` and ``borrowed`` control smoothing; the rest tune performance, not scores."""

    prior: float = 2000.0
    borrowed: float = 0.05
    shard_tokens: int = 1_500_000
    head_words: int = 1 << 19
    common_words: int = 512


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a trained model: its directory, total and distinct training token counts, and options."""

    folder: str
    tokens: int
    distinct_tokens: int
    options: ModelOptions

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageModel":
        location = Location(spark, model_dir)
        metadata = json.loads((location / "model.json").read_text())
        return cls(
            location.uri,
            metadata["tokens"],
            metadata["distinct_tokens"],
            ModelOptions(**metadata["options"]),
        )

    @property
    def shards(self) -> int:
        return max(math.ceil(self.tokens / self.options.shard_tokens), 1)

    def trie_file(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:08d}.arrow"

    def unigram_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.tokens + self.distinct_tokens + 1)


def train_language_model(
    docs: DataFrame, target: str, options: ModelOptions = ModelOptions()
) -> LanguageModel:
    """Train a model on all rows, including duplicates, and write it to the new directory ``target``.

    Null or empty text counts as one end token. A model trained on no rows assigns probability 1 to every text.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs).select("text")
    model_dir = require_empty_output_dir(spark, target)
    with ScratchScope() as scratch:
        partial_counts = map_partitions(texts, _count_words, "word long, n long")
        word_counts = materialize_and_free_shuffle(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
        )
        total_tokens, distinct_tokens = word_counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
        ).first()
        model = LanguageModel(model_dir, total_tokens, distinct_tokens, options)
        _write_head_words(model, word_counts)
        _write_common_pairs(model, texts)

        packets = map_partitions(
            texts,
            partial(_emit_count_packets, model),
            f"{_TRIGRAM_SCHEMA}, counts binary",
        )
        empty_payload = F.lit(Packer()(np.zeros(0, np.int64)))
        shard_placeholders = spark.range(model.shards, numPartitions=1).select(
            "id", *[empty_payload] * (len(_TRIGRAM_COLUMNS) + 1)
        )
        by_shard = packets.union(shard_placeholders).repartitionById(
            model.shards, F.col("shard").cast("int")
        )
        materialize_and_free_shuffle(
            map_partitions(by_shard, partial(_build_shard, model), "shard long"),
            "built-shards",
        )
    scratch.clear()
    (Location(spark, model_dir) / "model.json").create_text(
        json.dumps(asdict(model), indent=1)
    )
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    ``base_score`` and ``score`` are the log10 probabilities of the whole text under the unigram model and
    the full model, respectively. Null or empty text counts as one end token. Rows with the same ID are
    summed as one document, and rows with a null ID are dropped.
    """
    docs_with_id = select_id_and_text(docs).where("doc_id IS NOT NULL")
    request_schema = f"{_TRIGRAM_SCHEMA}, size long, doc_ids binary, doc_sizes binary"
    requests = map_partitions(
        docs_with_id, partial(_emit_lookup_requests, model), request_schema
    )
    # Any task can memory-map any shard, so Spark is free to split skewed partitions.
    by_shard = requests.hint("rebalance", "shard").sortWithinPartitions("shard")

    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    response_schema = "group long, doc_id binary, n_tokens binary, n_known binary, base_score binary, steps binary"
    responses = map_partitions(
        by_shard, partial(_process_lookup_requests, model, groups), response_schema
    ).hint("rebalance", "group")
    partial_sums = map_partitions(
        responses,
        _aggregate_scores,
        "doc_id long, n_tokens long, n_known long, base_score double, steps long",
    )
    return partial_sums.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score")),
        (-F.sum("steps") / STEPS_PER_LOG10).alias("score"),
    )


def _hash_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the token count of each text."""
    hashes, doc_lengths = [], []
    for chunk in iter_text_chunks([batch]):
        words = TextBuffer(pc.ascii_lower(chunk["text"])).words()
        hashes.append(
            np.insert(
                (words.hashes >> 2).view(np.int64) | _MIN_HASHED_KEY,
                words.bounds[1:],
                _END_TOKEN,
            )
        )
        doc_lengths.append(np.diff(words.bounds) + 1)
    return np.concatenate(hashes), np.concatenate(doc_lengths)


def _count_words(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches, 4 * _PACKET_TEXT_BYTES):
        words, counts = np.unique(_hash_tokens(chunk)[0], return_counts=True)
        yield pa.record_batch({"word": words, "n": counts})


def _write_head_words(model: LanguageModel, word_counts: DataFrame) -> None:
    """Write the end token followed by the ``head_words`` most frequent words, with their counts."""
    head_size = model.options.head_words
    # At most 32 * head_size words can meet this frequency threshold, regardless of vocabulary size.
    frequent_words = word_counts.where(
        (F.col("n") * (32 * head_size) >= model.tokens) | (F.col("word") == _END_TOKEN)
    )
    top_words = (
        frequent_words.orderBy(F.col("word") != _END_TOKEN, F.desc("n"), "word")
        .limit(head_size + 1)
        .toArrow()
    )
    head = {
        name: top_words[name].to_numpy() if len(top_words) else np.zeros(1, np.int64)
        for name in ("word", "n")
    }
    files.write_arrays(f"{model.folder}/head.arrow", head)


def _write_common_pairs(model: LanguageModel, texts: DataFrame) -> None:
    """Write the count and quantized log factor of every bigram formed from the top ``common_words`` tokens."""
    n_common = model.options.common_words

    def count_pairs(batches: Batches) -> Batches:
        counts = np.zeros(n_common * n_common, np.int64)
        for _, (token, prev_token, _), _ in _iter_trigrams(model, batches):
            common_idx = np.flatnonzero(np.maximum(token, prev_token) < n_common)
            counts += np.bincount(
                token[common_idx] * n_common + prev_token[common_idx],
                minlength=len(counts),
            )
        yield pa.record_batch({"pair": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        map_partitions(texts, count_pairs, "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    pair_counts = np.zeros(n_common * n_common, np.int64)
    pair_counts[totals["pair"].to_numpy()] = totals["n"].to_numpy()
    token = np.repeat(np.arange(n_common), n_common)
    steps = _compute_pair_steps(
        model, token, _get_word_counts(model, token, rare_counts=0), pair_counts
    )
    files.write_arrays(
        f"{model.folder}/pairs.arrow", {"n": pair_counts, "steps": steps}
    )


def _iter_trigrams(
    model: LanguageModel, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk, the keys of every token and its two predecessors, and the token count of each text."""
    head_index = pd.Index(files.memory_map_arrays(f"{model.folder}/head.arrow")["word"])
    for chunk in iter_text_chunks(batches, _PACKET_TEXT_BYTES):
        hashes, doc_lengths = _hash_tokens(chunk)
        ranks = head_index.get_indexer(hashes)
        token = np.where(ranks < 0, hashes, ranks)
        prev_token = np.roll(token, 1)
        yield chunk, np.stack(
            [
                token,
                prev_token,
                np.where(prev_token == _END_TOKEN, _END_TOKEN, np.roll(token, 2)),
            ]
        ), doc_lengths


def _assign_shards(model: LanguageModel, trigrams: np.ndarray) -> np.ndarray:
    token, prev_token, prev2_token = trigrams.view(np.uint64)
    is_common_pair = np.maximum(token, prev_token) < model.options.common_words
    shard_key = combine_hashes(
        combine_hashes(token, prev_token * (token < _MIN_HASHED_KEY)),
        prev2_token * is_common_pair,
    )
    return (mix64(shard_key) % model.shards).view(np.int64)


def _emit_count_packets(model: LanguageModel, batches: Batches) -> Batches:
    pack = Packer()
    for _, trigrams, _ in _iter_trigrams(model, batches):
        token, prev_token, prev2_token = trigrams.view(np.uint64)
        codes, unique_hashes = pd.factorize(
            mix64(mix64(combine_hashes(token, prev_token)) + prev2_token)
        )
        unique_idx = np.empty(len(unique_hashes), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        trigrams, counts = trigrams.take(unique_idx, axis=1), np.bincount(codes)
        yield pa.RecordBatch.from_pylist(
            [
                _build_trigram_packet(pack, shard, trigrams.take(indices, axis=1))
                | {"counts": pack(counts[indices])}
                for shard, indices in group_by_destination(
                    _assign_shards(model, trigrams)
                )
            ]
        )


def _emit_lookup_requests(model: LanguageModel, batches: Batches) -> Batches:
    """Yield per-shard lookup packets. Each includes its document IDs, so a retried task may chunk differently."""
    pack = Packer()
    for chunk, trigrams, doc_lengths in _iter_trigrams(model, batches):
        doc_ids = chunk["doc_id"].to_numpy()
        doc_idx = np.repeat(np.arange(len(chunk)), doc_lengths)
        packets = []
        for shard, indices in group_by_destination(_assign_shards(model, trigrams)):
            doc_sizes = np.bincount(doc_idx[indices], minlength=len(chunk))
            metadata = {
                "size": len(indices),
                "doc_ids": pack(doc_ids[doc_sizes > 0]),
                "doc_sizes": pack(doc_sizes[doc_sizes > 0]),
            }
            packets.append(
                _build_trigram_packet(pack, shard, trigrams.take(indices, axis=1))
                | metadata
            )
        yield pa.RecordBatch.from_pylist(packets)


def _build_trigram_packet(pack: Packer, shard: int, trigrams: np.ndarray) -> dict:
    return {"shard": shard} | dict(zip(_TRIGRAM_COLUMNS, map(pack, trigrams)))


def _build_shard(model: LanguageModel, batches: Batches) -> Batches:
    """Build and write the trie for this partition's single shard. Its first level stores exact rare-word counts."""
    packets = pa.Table.from_batches(batches)
    options = model.options
    keys, levels = build_trie_levels(
        np.stack([unpack(packets[name]) for name in _TRIGRAM_COLUMNS]),
        unpack(packets["counts"]),
    )
    unigrams, bigrams, trigrams = levels
    rare_counts = np.where(keys >= _MIN_HASHED_KEY, unigrams.counts, 0).astype(np.int64)
    token = keys[bigrams.parents]
    prev_token = keys[bigrams.words]
    word_counts = _get_word_counts(model, keys, rare_counts)[bigrams.parents]
    pair_counts = _override_common_pairs(model, "n", token, prev_token, bigrams.counts)
    pair_steps = _compute_pair_steps(model, token, word_counts, pair_counts)

    # The first word of a text has only one token of context.
    trigram_counts = np.where(
        prev_token[trigrams.parents] == _END_TOKEN, 0, trigrams.counts
    )
    pair_mass = pair_counts + options.prior * model.unigram_probability(word_counts)
    trigram_steps = _quantise(
        1 + trigram_counts / (options.borrowed * pair_mass[trigrams.parents])
    )

    shard = packets["shard"][0].as_py()
    write_trie(
        model.trie_file(shard), keys, levels, [rare_counts, pair_steps, trigram_steps]
    )
    yield pa.record_batch({"shard": [shard]})


def _get_word_counts(
    model: LanguageModel, keys: np.ndarray, rare_counts: np.ndarray | int
) -> np.ndarray:
    head_counts = files.memory_map_arrays(f"{model.folder}/head.arrow")["n"]
    return np.where(
        keys < _MIN_HASHED_KEY, head_counts.take(keys, mode="clip"), rare_counts
    )


def _override_common_pairs(
    model: LanguageModel,
    column: str,
    token: np.ndarray,
    prev_token: np.ndarray,
    shard_values: np.ndarray,
) -> np.ndarray:
    """Use the head's global values for common bigrams, since a shard sees only some of their trigrams, or none."""
    n_common = model.options.common_words
    values = shard_values.copy()
    common_idx = np.flatnonzero(np.maximum(token, prev_token) < n_common)
    values[common_idx] = files.memory_map_arrays(f"{model.folder}/pairs.arrow")[column][
        token[common_idx] * n_common + prev_token[common_idx]
    ]
    return values


def _compute_pair_steps(
    model: LanguageModel,
    token: np.ndarray,
    word_counts: np.ndarray,
    pair_counts: np.ndarray,
) -> np.ndarray:
    gain = 1 + pair_counts / (
        model.options.prior * model.unigram_probability(word_counts)
    )
    context_mass = model.options.borrowed * (word_counts + model.options.prior)
    return _quantise(
        gain
        * np.where(token == _END_TOKEN, 1, context_mass / (pair_counts + context_mass))
    )


def _quantise(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(factors) * STEPS_PER_LOG10).astype(np.int64)


def _process_lookup_requests(
    model: LanguageModel, groups: int, batches: Batches
) -> Batches:
    """Look up the requested trigrams and yield partial sums, hashed by document ID into ``groups`` buckets."""
    pack = Packer()
    open_trie = lru_cache(maxsize=1)(Trie)
    for batch in batches:
        for shard, indices in group_by_destination(batch["shard"].to_numpy()):
            requests, trie = batch.take(indices), open_trie(model.trie_file(shard))
            slices = slice_by_weight(requests["size"].to_numpy(), _LOOKUP_BATCH_SIZE)
            sums = np.concatenate(
                [
                    _look_up_scores(model, trie, requests[row_slice])
                    for row_slice in slices
                ],
                axis=1,
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {"group": group}
                    | dict(
                        zip(
                            ("doc_id", *_SUM_COLUMNS),
                            map(pack, sums.take(doc_idx, axis=1)),
                        )
                    )
                    for group, doc_idx in group_by_destination(
                        (mix64(sums[0]) % groups).view(np.int64)
                    )
                ]
            )


def _look_up_scores(
    model: LanguageModel, trie: Trie, requests: pa.RecordBatch
) -> np.ndarray:
    """Return an array with one row of document IDs followed by one row per entry in ``_SUM_COLUMNS``.

    ``base_score`` is a float64 reinterpreted as int64, and ``steps`` is the quantized negative log probability.
    """
    trigrams = np.stack([unpack(requests[name]) for name in _TRIGRAM_COLUMNS])
    doc_sizes = unpack(requests["doc_sizes"])
    node_values = np.zeros(trigrams.shape, np.int64)
    for level, (matched, values) in zip(node_values, trie.walk(trigrams)):
        level[matched] = values
    counts = _get_word_counts(model, trigrams[0], node_values[0])
    prior = model.options.prior
    unigram_probs = model.unigram_probability(counts)
    pair_steps = _override_common_pairs(
        model, "steps", trigrams[0], trigrams[1], node_values[1]
    )
    steps = (
        _quantise(unigram_probs * prior / (counts + prior))
        + pair_steps
        + node_values[2]
    )
    sum_by_doc = partial(np.add.reduceat, indices=np.cumsum(doc_sizes) - doc_sizes)
    sums = [
        doc_sizes,
        sum_by_doc(np.sign(counts)),
        sum_by_doc(np.log10(unigram_probs)).view(np.int64),
        -sum_by_doc(steps),
    ]
    return np.stack([unpack(requests["doc_ids"]), *sums])


def _aggregate_scores(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["base_score"]).to_numpy(), 8 * CHUNK_BYTES
        ):
            responses = batch[row_slice]
            doc_idx, doc_ids = pd.factorize(unpack(responses["doc_id"]))
            partial_sums = {name: unpack(responses[name]) for name in _SUM_COLUMNS}
            partial_sums["base_score"] = partial_sums["base_score"].view(np.float64)
            sums = {
                name: np.bincount(doc_idx, values).astype(values.dtype)
                for name, values in partial_sums.items()
            }
            yield pa.record_batch({"doc_id": doc_ids} | sums)
