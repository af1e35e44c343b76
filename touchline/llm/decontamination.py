"""Detection of verbatim, edited and paraphrased copies of benchmark items in training documents.

Rare word n-grams of the items serve as *seeds*. Passages around seeds are extracted from the documents
and joined to the items on those seeds, and each pair is scored with Smith-Waterman alignment. Neither
documents nor items are broadcast; a bounded-size Bloom filter only drops seedless passages before the join.

An n-gram is rare if its words are unlikely to co-occur by chance, based on their corpus frequencies
*outside* that n-gram. The n-gram's own frequency would be misleading: the more often an item has leaked,
the less rare its n-grams would appear.

A seed joins to every item that contains it, even if many items share it in an instruction or a reading
passage. Optimizations never affect the results: identical passages are deduplicated before alignment,
and a pair is skipped if it has too few words in common to reach the minimum score.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.alignment import GAP, MATCH, align
from touchline.llm.bloom_filter import BloomFilter
from touchline.llm.documents import (
    left_join_to_doc_ids,
    select_id_and_text,
    materialize_and_free_shuffle,
    sanitized_text,
    exclude_doc_ids,
)
from touchline.llm.tasks import map_text_chunks
from touchline.llm.words import (
    LETTER_OR_DIGIT,
    Spans,
    TextBuffer,
    normalize_texts,
    positions_within_runs,
)
from touchline.operators.joins import lookup


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for detecting a leaked benchmark item.

    An n-gram of ``seed_words`` words is a seed if the product of its words' relative frequencies outside
    the n-gram is at most ``seed_chance``, or if it is in the rarer half of its item's n-grams, so that
    every item has seeds. A seed selected for one item applies to all items that contain it.

    An alignment gains 2 points per matching word and loses 1 per substitution, insertion or deletion. Its
    score is its points divided by those of a verbatim copy, with item length capped at ``full_words``
    words. A leak must score at least ``min_score``. Items shorter than ``min_item_words`` words are
    ignored because they match by chance.
    """

    seed_words: int = 3
    seed_chance: float = 1e-9
    min_score: float = 0.5
    full_words: int = 50
    min_item_words: int = 5


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``score``, and the character offsets ``start`` and ``end`` of each leak.

    ``items`` has ``item_id`` and ``text`` columns. Words are case-insensitive runs of letters and digits.
    Only the best match per item and passage is reported. Null and empty texts match nothing, and
    duplicate rows on either side produce duplicate results.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    indexed_items = items.select(
        "item_id", sanitized_text(), F.monotonically_increasing_id().alias("item")
    )
    benchmark = materialize_and_free_shuffle(indexed_items, "items")
    word_schema = "item long, place long, item_words long, word long, seed long"
    item_words = map_text_chunks(
        benchmark.select("item", "text"),
        partial(_extract_item_words, rule),
        word_schema,
    )
    item_words = materialize_and_free_shuffle(
        item_words.filter(F.col("item_words") >= rule.min_item_words), "item-words"
    )
    seeds = materialize_and_free_shuffle(
        _select_rare_seeds(
            item_words, _count_corpus_ngrams(texts, item_words, rule), rule
        ),
        "seeds",
    )

    # Beyond this many words from a seed, gap penalties would reduce any alignment's score to zero.
    margin = (seeds.agg(F.max("item_words")).first()[0] or 0) * (1 - MATCH // GAP)
    extract = partial(
        _extract_candidate_passages,
        spark.sparkContext.broadcast(BloomFilter.of(seeds, "seed")),
        margin,
        rule,
    )
    passages = map_text_chunks(
        texts, extract, "doc_id long, offset long, text string, seeds array<long>"
    )
    passages = materialize_and_free_shuffle(
        passages.withColumn("passage", F.unhex(F.sha2("text", 256))), "passages"
    )
    unique_passages = materialize_and_free_shuffle(
        passages.select("passage", "text", "seeds").dropDuplicates(["passage"]),
        "distinct-passages",
    )

    seed_hits = unique_passages.select(
        "passage", F.explode("seeds").alias("seed")
    ).join(seeds, "seed")
    pairs = (
        seed_hits.select("passage", "item")
        .distinct()
        .join(unique_passages.drop("seeds"), "passage")
    )
    pairs = pairs.join(benchmark.withColumnRenamed("text", "item_text"), "item").hint(
        "rebalance"
    )
    schema = f"passage binary, item_id {dict(benchmark.dtypes)['item_id']}, score double, start long, end long"
    matches = map_text_chunks(pairs, partial(_align_pairs, rule), schema).filter(
        F.col("score") >= rule.min_score
    )
    leaks = passages.select("passage", "doc_id", "offset").join(
        materialize_and_free_shuffle(matches, "copies"), "passage"
    )
    return leaks.selectExpr(
        "doc_id",
        "item_id",
        "score",
        "offset + start AS start",
        "offset + `end` AS `end`",
    )


def flag_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag and its highest-scoring leak.

    Uncontaminated documents get a score of 0 and null leak columns. Ties go to the earliest leak.
    Rows with the same ID, including null, are treated as one document.
    """
    best_leak = F.min(
        F.struct((-F.col("score")).alias("rank"), "start", "end", "item_id", "score")
    ).alias("best")
    return left_join_to_doc_ids(
        docs, find_leaks(docs, items, rule).groupBy("doc_id").agg(best_leak)
    ).select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("best.score", F.lit(0.0)).alias("score"),
        "best.item_id",
        "best.start",
        "best.end",
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop all rows with the ID of a contaminated document, leaving the other rows unchanged."""
    return exclude_doc_ids(docs, find_leaks(docs, items, rule))


def _words(texts: pa.Array) -> Spans:
    return TextBuffer(normalize_texts(texts)).words(LETTER_OR_DIGIT)


def _extract_item_words(rule: LeakRule, piece: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per word of each item, with the n-gram starting at that word, if any."""
    words = _words(piece["text"])
    word_counts, (ngram_starts, ngrams) = np.diff(words.bounds), words.ngrams(
        rule.seed_words
    )
    seeds = np.ma.masked_all(len(words.starts), np.int64)
    seeds[ngram_starts] = ngrams.view(np.int64)
    return pa.record_batch(
        {
            "item": piece["item"].take(words.owners),
            "place": positions_within_runs(word_counts),
            "item_words": word_counts[words.owners],
            "word": words.hashes.view(np.int64),
            "seed": pa.array(seeds),
        }
    )


def _count_corpus_ngrams(
    texts: DataFrame, item_words: DataFrame, rule: LeakRule
) -> DataFrame:
    """Count the items' words and n-grams in the corpus by ``key``. The null key holds the total word count."""
    keys = item_words.select(
        F.explode(F.array_compact(F.array("word", "seed"))).alias("key")
    )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        BloomFilter.of(keys, "key")
    )

    def count_keys(piece: pa.RecordBatch) -> pa.RecordBatch:
        words = _words(piece["text"])
        hashes = np.append(words.hashes, words.ngrams(rule.seed_words)[1]).view(
            np.int64
        )
        matched_keys, counts = np.unique(
            hashes[broadcast_filter.value.matches(hashes)], return_counts=True
        )
        key_array = pa.concat_arrays([pa.array(matched_keys), pa.nulls(1, pa.int64())])
        return pa.record_batch(
            {"key": key_array, "n": np.append(counts, len(words.hashes))}
        )

    partial_counts = map_text_chunks(
        texts.select("text"), count_keys, "key long, n long"
    )
    return materialize_and_free_shuffle(
        partial_counts.groupBy("key").agg(F.sum("n").alias("n")), "corpus-counts"
    )


def _select_rare_seeds(
    item_words: DataFrame, counts: DataFrame, rule: LeakRule
) -> DataFrame:
    """Select seeds from the n-grams that occur in the corpus, and pair each with every item containing it."""
    total = counts.filter("key IS NULL").agg(F.sum("n")).first()[0] or 1
    window = Window.partitionBy("item").orderBy("place")
    outside_counts = (
        F.lead("word_count", i).over(window) - F.col("seed_count")
        for i in range(rule.seed_words)
    )
    with_counts = lookup(
        item_words, counts, "key", "n", word_count="word", seed_count="seed"
    )
    scored = with_counts.withColumn(
        "chance", math.prod(n / total for n in outside_counts)
    ).filter("seed_count > 0")
    ranked = scored.withColumn(
        "commonness",
        F.percent_rank().over(Window.partitionBy("item").orderBy("chance")),
    )
    is_rare = (F.col("chance") <= rule.seed_chance) | (F.col("commonness") <= 0.5)
    item_ngrams = item_words.select("seed", "item", "item_words").distinct()
    return item_ngrams.join(
        materialize_and_free_shuffle(
            ranked.filter(is_rare).select("seed").distinct(), "rare-ngrams"
        ),
        "seed",
    )


def _extract_candidate_passages(
    seeds: Broadcast, margin: int, rule: LeakRule, piece: pa.RecordBatch
) -> pa.RecordBatch:
    """Extract ``margin`` words on both sides of every Bloom filter hit, merging overlapping passages."""
    words = _words(piece["text"])
    ngram_starts, ngrams = words.ngrams(rule.seed_words)
    hits = seeds.value.matches(ngrams.view(np.int64))
    hit_positions = ngram_starts[hits]
    hit_hashes = ngrams[hits].view(np.int64)
    hit_rows = words.owners[hit_positions]
    window_starts = np.maximum(hit_positions - margin, words.bounds[hit_rows])
    window_ends = np.minimum(hit_positions + margin, words.bounds[hit_rows + 1])

    offsets = np.append(
        np.flatnonzero(window_starts >= np.append(0, window_ends)[:-1]), len(hits)
    )
    first_hits = offsets[:-1]
    last_hits = offsets[1:] - 1
    starts, stops = words.character_spans(
        window_starts[first_hits], window_ends[last_hits] - 1
    )
    rows = hit_rows[first_hits].tolist()
    texts = {row: piece["text"][row].as_py() for row in set(rows)}
    return pa.record_batch(
        {
            "doc_id": piece["doc_id"].take(hit_rows[first_hits]),
            "offset": starts,
            "text": pa.array(
                [
                    texts[row][start:stop]
                    for row, start, stop in zip(rows, starts, stops)
                ],
                pa.string(),
            ),
            "seeds": pa.array(
                [np.unique(hit_hashes[lo:hi]) for lo, hi in pairwise(offsets)],
                pa.list_(pa.int64()),
            ),
        }
    )


def _align_pairs(rule: LeakRule, pairs: pa.RecordBatch) -> pa.RecordBatch:
    passages = _words(pairs["text"])
    items = _words(pairs["item_text"])
    sequences = (
        np.split(words.hashes, words.bounds[1:-1]) for words in (items, passages)
    )
    verbatim_points = MATCH * np.minimum(np.diff(items.bounds), rule.full_words)
    points, word_starts, word_ends = np.zeros((3, len(pairs)), np.int64)
    for row, (item, passage) in enumerate(zip(*sequences)):
        # Upper bound on the score: every item word present in the passage matches, with no penalties.
        if (
            MATCH * np.isin(item, passage).sum() / verbatim_points[row]
            >= rule.min_score
        ):
            points[row], word_starts[row], word_ends[row] = align(item, passage)
    starts, stops = passages.character_spans(
        passages.bounds[:-1] + word_starts, passages.bounds[:-1] + word_ends - 1
    )
    return pa.record_batch(
        {
            "passage": pairs["passage"],
            "item_id": pairs["item_id"],
            "score": np.minimum(points / verbatim_points, 1),
            "start": starts,
            "end": stops,
        }
    )
