"""Detect license texts and notices by the Dice coefficient over word bigrams, using only built-in Spark functions.

A notice may be a sentence, a line, a paragraph or the whole file, so each of these *passages* is
compared. For bigram sets P and T, Dice is ``2 |P ∩ T| / (|P| + |T|)``. It can only reach a threshold t if
``|P|`` lies between ``|T| t / (2 - t)`` and ``|T| (2 - t) / t``. This length filter prunes most templates
before any intersection is computed.

A license may also be embedded in a longer text, so every *span* of consecutive sentences within these
bounds is compared too. A line break ends a sentence, so this covers all spans of lines or paragraphs.
"""

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.documents import (
    left_join_to_doc_ids,
    select_id_and_text,
    materialize_and_free_shuffle,
)
from touchline.llm.license_templates import TEMPLATES
from touchline.sources.files import Location

# Limit the total size because the templates are sent to every task.
MAX_TEMPLATE_CHARACTERS = 8 << 20

_NON_WORD_PATTERN = r"[^a-z0-9\p{L}\p{N}]+"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n"
_NON_WORD_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"


def read_templates(spark: SparkSession, template_dir: str) -> list[tuple[str, str]]:
    """Read full license texts from files named ``<license>.txt``, as published in the SPDX License List."""
    root = Location(spark, template_dir)
    files = {
        name.removesuffix(".txt"): root / name
        for name in root.names()
        if name.endswith(".txt")
    }
    if not 0 < sum(file.size() for file in files.values()) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The .txt files in {root.uri} must hold from 1 to {MAX_TEMPLATE_CHARACTERS} bytes"
        )
    return [(name, file.read_text()) for name, file in files.items()]


def find_licenses(
    docs: DataFrame,
    min_dice: float = 0.8,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """Return ``doc_id``, ``license`` and ``dice`` for each distinct passage that matches a template.

    ``templates`` contains (license name, text) pairs. Matching ignores case, punctuation, whitespace
    and the "licence"/"license" spelling. Each passage is assigned its best-matching template, with ties
    broken alphabetically by license name. Null texts and passages shorter than two words never match.

    A matching sentence span adds a row unless the document already has an identical one. Overlapping spans
    of similar size are treated as one notice and only the best match is kept, so that part of one license
    is not misidentified as another.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates must have from 1 to {MAX_TEMPLATE_CHARACTERS} characters"
        )
    min_overlap = Fraction(str(min_dice)) / (2 - Fraction(str(min_dice)))
    templates_df = _normalize_templates(docs.sparkSession, templates)
    anchor_words = _select_anchor_words(templates_df.collect(), min_overlap)

    normalized = select_id_and_text(docs).select(
        "doc_id", _normalize_text("text").alias("text")
    )
    prefiltered = normalized.filter(
        _contains_any(_words("text"), anchor_words)
    ).withColumn("text_id", F.monotonically_increasing_id())
    candidate_texts = materialize_and_free_shuffle(
        _with_candidate_templates(
            materialize_and_free_shuffle(prefiltered, "anchored"),
            templates_df,
            min_overlap,
        ),
        "suspects",
    )
    splits = [
        F.split("text", separator)
        for separator in (_SENTENCE_END_PATTERN, "\n", _NON_WORD_LINE_PATTERN)
    ]
    passages = candidate_texts.select(
        "doc_id",
        F.explode(F.array_distinct(F.concat(F.array("text"), *splits))).alias("text"),
    )
    passage_bigrams = passages.filter(
        _contains_any(_words("text"), anchor_words)
    ).select(
        "doc_id",
        F.xxhash64("text").alias("passage"),
        F.explode(_bigram_set("text")).alias("bigrams"),
    )

    size_sql = "size(template_bigrams)"
    numerator = min_overlap.numerator
    denominator = min_overlap.denominator
    allowed_sizes = F.expr(
        f"sequence(({size_sql} * {numerator}L + {denominator - 1}) div {denominator}, {size_sql} * {denominator}L div {numerator})"
    )
    size_index = templates_df.select("template", F.explode(allowed_sizes).alias("size"))
    candidate_pairs = passage_bigrams.join(
        F.broadcast(size_index), F.size("bigrams") == F.col("size")
    )
    scored_pairs = candidate_pairs.join(
        F.broadcast(templates_df), "template"
    ).withColumn(
        "dice",
        F.expr(
            f"2 * size(array_intersect(bigrams, template_bigrams)) / (size + {size_sql})"
        ),
    )
    best_matches = (
        scored_pairs.filter(F.col("dice") >= min_dice)
        .groupBy("doc_id", "passage")
        .agg(_best_match())
    )
    passage_matches = materialize_and_free_shuffle(
        best_matches.select("doc_id", "closest.license", "closest.dice"),
        "close-passages",
    )
    span_matches = _score_spans(
        _explode_new_span_bigrams(candidate_texts, templates_df), templates_df
    ).filter(F.col("dice") >= min_dice)
    return passage_matches.unionByName(
        _select_best_spans(span_matches).subtract(passage_matches)
    )


def scan_licenses(
    docs: DataFrame,
    min_dice: float = 0.8,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """Return one row per ``doc_id`` with the best ``license``, its ``dice`` score and all matched ``licenses``, sorted.

    If nothing matches, these are null, 0 and empty. Rows with the same ID, including null, count as one document.
    """
    matches = find_licenses(docs, min_dice, templates)
    by_doc = matches.groupBy("doc_id").agg(
        _best_match(), F.sort_array(F.collect_set("license")).alias("licenses")
    )
    return left_join_to_doc_ids(docs, by_doc).select(
        "doc_id",
        "closest.license",
        F.coalesce("closest.dice", F.lit(0.0)).alias("dice"),
        F.coalesce("licenses", F.array()).alias("licenses"),
    )


def _with_candidate_templates(
    texts: DataFrame, templates_df: DataFrame, min_overlap: Fraction
) -> DataFrame:
    """Filter to texts that share enough bigrams with a template for a match to be possible.

    Adds ``possible`` (the candidate templates) and ``max_size`` (the maximum bigram count of a match).
    """
    numerator = min_overlap.numerator
    denominator = min_overlap.denominator
    template_bigrams = templates_df.selectExpr(
        "template",
        "size(template_bigrams) AS size",
        "explode(template_bigrams) AS bigram",
    )
    text_bigrams = texts.select(
        "text_id", F.explode(_bigram_set("text")[0]).alias("bigram")
    )
    overlap_counts = (
        text_bigrams.join(F.broadcast(template_bigrams), "bigram")
        .groupBy("text_id", "template", "size")
        .count()
    )
    candidate_templates = (
        overlap_counts.filter(f"count * {denominator}L >= size * {numerator}L")
        .groupBy("text_id")
        .agg(
            F.collect_list("template").alias("possible"),
            F.expr(f"max(size) * {denominator}L div {numerator} AS max_size"),
        )
    )
    return texts.join(candidate_templates, "text_id")


def _split_sentences(candidate_texts: DataFrame) -> DataFrame:
    """Return one row per sentence, with its index as ``last`` and the ``earliest`` start of a match ending there.

    ``bigrams`` holds the sentence's own bigrams, and ``link`` the bigram crossing from the previous sentence.
    Sentences are grouped into blocks that close once they exceed ``max_size`` distinct bigrams. A match
    cannot cover a full block, so it starts either in the block where it ends or in the previous one.
    """
    passthrough_cols = ["text_id", "doc_id", "possible", "max_size"]
    max_size = F.col("max_size")

    def shingle_sentence(words: Column, index: Column) -> Column:
        prev_word = F.element_at(F.get("words", index - 1), -1)
        boundary_bigram = F.array_compact(
            F.array(F.concat(prev_word, F.lit(" "), words[0]))
        )
        # Truncate to max_size + 1 bigrams, which is enough to rule out every span containing this sentence.
        return F.struct(
            boundary_bigram.alias("link"),
            F.slice(_bigrams(words), 1, (max_size + 1).cast("int")).alias("bigrams"),
        )

    def add_sentence(acc: Column, sentence: Column) -> Column:
        is_full = F.size(acc["seen"]) > max_size
        bigrams = F.array_union(sentence["link"], sentence["bigrams"])
        return F.struct(
            F.when(is_full, F.array_append(acc["cuts"], acc["next"]))
            .otherwise(acc["cuts"])
            .alias("cuts"),
            F.when(is_full, bigrams)
            .otherwise(F.array_union(acc["seen"], bigrams))
            .alias("seen"),
            (acc["next"] + 1).alias("next"),
        )

    def build_block(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get("cuts", index + 1), F.size("sentences"))
        earliest = F.coalesce(F.get("cuts", index - 1), F.lit(0)).alias("earliest")
        return F.struct(
            earliest,
            start.alias("cut"),
            F.slice("sentences", start + 1, end - start).alias("block"),
        )

    sentence_words = F.transform(
        F.split("text", _SENTENCE_END_PATTERN),
        lambda sentence: F.array_remove(_words(sentence), ""),
    )
    initial_state = F.expr(
        "named_struct('cuts', array(0), 'seen', CAST(array() AS array<string>), 'next', 0)"
    )
    return (
        candidate_texts.repartition("text_id")
        .select(
            *passthrough_cols,
            _evaluate_once(
                F.filter(sentence_words, lambda words: F.size(words) > 0)
            ).alias("words"),
        )
        .select(
            *passthrough_cols,
            _evaluate_once(F.transform("words", shingle_sentence)).alias("sentences"),
        )
        .withColumn(
            "cuts",
            _evaluate_once(
                F.aggregate("sentences", initial_state, add_sentence)["cuts"]
            ),
        )
        .select(*passthrough_cols, F.inline(F.transform("cuts", build_block)))
        .select(
            *passthrough_cols,
            "earliest",
            "cut",
            F.posexplode("block").alias("place", "sentence"),
        )
        .selectExpr(*passthrough_cols, "earliest", "cut + place AS last", "sentence.*")
    )


def _explode_new_span_bigrams(
    candidate_texts: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Return one row per new bigram that sentence ``last`` adds to the span starting at ``first``.

    Each row lists the candidate templates that contain the bigram.
    """
    template_bigrams = templates_df.select(
        "template", F.explode("template_bigrams").alias("bigram")
    )
    inverted_index = template_bigrams.groupBy("bigram").agg(
        F.collect_list("template").alias("holders")
    )
    prev_occurrence_start = F.lag("begun").over(
        Window.partitionBy("text_id", "bigram").orderBy("last", "begun")
    )
    passthrough_cols = ["text_id", "doc_id", "max_size", "last"]
    return (
        _split_sentences(candidate_texts)
        .selectExpr(
            *passthrough_cols,
            "possible",
            "earliest",
            "size(link) AS links",
            "posexplode(concat(link, bigrams))",
        )
        .selectExpr(
            *passthrough_cols,
            "possible",
            "earliest",
            "col AS bigram",
            "IF(pos < links, last - 1, last) AS begun",
        )
        .join(F.broadcast(inverted_index), "bigram", "left")
        .selectExpr(
            *passthrough_cols,
            "earliest",
            "bigram",
            "begun",
            "array_intersect(holders, possible) AS templates",
        )
        .withColumn("new_from", F.greatest("earliest", prev_occurrence_start + 1))
        .filter("new_from <= begun")
        .selectExpr(
            *passthrough_cols,
            "templates",
            "explode(sequence(new_from, begun)) AS first",
        )
    )


def _score_spans(new_bigrams: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Compute the Dice coefficient for each span and template using running sums.

    A span whose last sentence adds no template bigrams is skipped, since it scores higher without that sentence.
    """
    span_start_cols = ["text_id", "doc_id", "first"]
    template_sizes = templates_df.select(
        "template", "license", F.size("template_bigrams").alias("template_size")
    )
    return (
        new_bigrams.groupBy(*span_start_cols, "last", "max_size")
        .agg(
            F.count("*").alias("added"),
            F.flatten(F.collect_list("templates")).alias("templates"),
        )
        .withColumn(
            "size",
            F.sum("added").over(Window.partitionBy(*span_start_cols).orderBy("last")),
        )
        .filter("size <= max_size")
        .select(
            *span_start_cols, "last", "size", F.explode("templates").alias("template")
        )
        .groupBy(*span_start_cols, "last", "size", "template")
        .count()
        .withColumn(
            "shared",
            F.sum("count").over(
                Window.partitionBy(*span_start_cols, "template").orderBy("last")
            ),
        )
        .join(F.broadcast(template_sizes), "template")
        .withColumn("dice", F.expr("2 * shared / (size + template_size)"))
    )


def _select_best_spans(spans: DataFrame) -> DataFrame:
    """Greedily select spans by descending Dice, skipping any that overlaps a selected span half to twice its size."""

    def add_if_no_conflict(selected: Column, span: Column) -> Column:
        def conflicts_with(other: Column) -> Column:
            overlaps = (other["first"] <= span["last"]) & (
                span["first"] <= other["last"]
            )
            return (
                overlaps
                & (other["size"] <= 2 * span["size"])
                & (span["size"] <= 2 * other["size"])
            )

        return F.when(F.exists(selected, conflicts_with), selected).otherwise(
            F.concat(F.array(span), selected)
        )

    ranked_span = F.expr(
        "struct(-dice AS rank, license, last - first AS length, first, last, size, dice)"
    )
    by_text = spans.groupBy("text_id", "doc_id").agg(
        F.sort_array(F.collect_list(ranked_span)).alias("runs")
    )
    best_spans = by_text.select(
        "doc_id",
        F.inline(F.aggregate("runs", F.slice("runs", 1, 0), add_if_no_conflict)),
    )
    return best_spans.select("doc_id", "license", "dice")


def _best_match() -> Column:
    return F.min(F.struct((-F.col("dice")).alias("rank"), "license", "dice")).alias(
        "closest"
    )


def _normalize_text(text_col: str) -> Column:
    return F.replace(F.lower(text_col), F.lit("licenc"), F.lit("licens"))


def _words(text_col: Column | str) -> Column:
    """Split lowercased text into words. The result may have an empty string at either end."""
    return F.split(text_col, _NON_WORD_PATTERN)


def _contains_any(words: Column, keywords: list[str]) -> Column:
    return F.exists(words, lambda word: word.isin(keywords))


def _evaluate_once(expr: Column) -> Column:
    """Force an expression to be evaluated once, however many downstream expressions reference it."""
    return F.explode(F.array(expr))


def _bigrams(words: Column) -> Column:
    n_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return F.array_distinct(bigrams)


def _bigram_set(text_col: Column | str) -> Column:
    """Return the distinct bigrams wrapped in a single-element array, so that exploding it evaluates them once."""
    return F.transform(F.array(F.array_remove(_words(text_col), "")), _bigrams)


def _normalize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Normalize the templates and extract their bigrams with the same expressions used for documents."""
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    entries = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("template", "entry")
    )
    texts = entries.selectExpr("template", "entry[0] AS license", "entry[1] AS text")
    templates_df = texts.select(
        "template",
        "license",
        F.explode(_bigram_set(_normalize_text("text"))).alias("template_bigrams"),
    )
    return templates_df.filter(F.size("template_bigrams") > 0)


def _select_anchor_words(template_rows: list[Row], min_overlap: Fraction) -> list[str]:
    """Select words such that every match contains at least one, so other texts can skip bigram extraction.

    This is prefix filtering: a match contains at least the fraction ``min_overlap`` of a template's bigrams,
    so it must intersect any subset larger than the remainder. Long words are preferred because they tend to be rare.
    """
    anchor_words: set[str] = set()
    for row in template_rows:
        longer_words = [
            max(bigram.split(" "), key=len) for bigram in row.template_bigrams
        ]
        max_missing = len(longer_words) - math.ceil(min_overlap * len(longer_words))
        anchor_words.update(
            sorted(longer_words, key=len, reverse=True)[: max_missing + 1]
        )
    return sorted(anchor_words)
