"""Quality rules whose thresholds adapt to each language and source.

Text metrics are computed in a single pass. Quantile sketches of the resulting signals give each language and
source its own thresholds, which are joined back to the metrics. Only small numeric rows are shuffled.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import quantile_sketch
from touchline.llm.documents import (
    select_id_and_text,
    materialize_and_free_shuffle,
    exclude_doc_ids,
)
from touchline.llm.tasks import map_text_chunks
from touchline.llm.words import (
    UTF8_CONTINUATION,
    Spans,
    TextBuffer,
    byte_class,
    combine_hashes,
    mix64,
)

# Each signal is (numerator, denominator, allowance). The allowance is what one benign occurrence, such as a
# phone number, adds to the numerator. Thresholds are fitted with it, so ranges have nonzero width even where
# nearly all counts are zero. Texts are evaluated without it, so none is rejected merely for being short.
SIGNALS = {
    "word_length": ("word_chars", "n_words", 0),
    "symbols": ("n_symbols", "n_words", 2),
    "digits": ("n_numeric_words", "n_words", 3),
    "capitals": ("n_capitals", "word_chars", 20),
    "duplicate_lines": ("n_dup_lines", "n_lines - n_dup_lines", 1),
    "repeated_words": ("n_repeat_words", "n_words", 6),
}

# The only signal that has a lower threshold as well as an upper one.
_TWO_SIDED_SIGNAL = "word_length"

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_numeric_words",
)
_SYMBOLS = byte_class(b"#*$%&|<>")
_CAPITALS = byte_class(string.ascii_uppercase.encode())
_DIGITS = byte_class(string.digits.encode())
_NON_NEWLINE = byte_class(bytes(range(256)).replace(b"\n", b""))


@dataclass(frozen=True)
class QualityRule:
    """Criteria for rejecting a text.

    The base rule applies globally and rejects texts with fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated trigrams. Thresholds are fitted on the remaining texts of each
    language and source. A signal is out of range beyond the ``tail`` quantile plus ``reach`` times that
    quantile's distance from the median, so nothing is dropped from a source without outliers, and all outliers
    are dropped if their fraction is at most ``tail``. A source's sketch is merged with that of its language,
    weighted as ``prior_docs`` texts, which stabilizes the thresholds of small sources.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 0.25
    reach: float = 15.0
    prior_docs: int = 50


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the following counts per row, treating null text as empty.

    - ``n_words``: runs of characters other than ASCII whitespace; ``word_chars``: code points in those runs
    - ``n_symbols``: characters in ``#*$%&|<>``; ``n_capitals``: characters in A-Z; ``n_numeric_words``: words with 0-9
    - ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text
    """
    texts = select_id_and_text(
        docs, *(F.col(name).cast("string") for name in ("lang", "source"))
    )
    schema = "doc_id long, lang string, source string, " + ", ".join(
        f"{name} long" for name in _COUNT_COLUMNS
    )
    return map_text_chunks(texts, _compute_batch_metrics, schema)


def assess_quality(docs: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``out_of_range`` (signal names) to the output of ``compute_text_metrics``.

    Every row is counted and returned, regardless of its id. A null language or source forms its own
    group. Null and empty texts fail the base rule; long texts are not truncated.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rule.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rule.min_words) | too_repetitive
    metrics = materialize_and_free_shuffle(
        compute_text_metrics(docs).withColumn("base_failed", base_failed),
        "quality-signals",
    )

    thresholds = compute_thresholds(metrics.where("NOT base_failed"), rule)
    ranges = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("low", "high")))
    ).alias("ranges")
    group_ranges = materialize_and_free_shuffle(
        thresholds.groupBy(F.struct("lang", "source").alias("group")).agg(ranges),
        "quality-ranges",
    )

    joined = metrics.join(
        group_ranges, F.struct("lang", "source") == F.col("group"), "left"
    )
    violations = [
        F.when(
            ~_signal_ratio(name).between(
                F.col("ranges")[name]["low"], F.col("ranges")[name]["high"]
            ),
            name,
        )
        for name in SIGNALS
    ]
    out_of_range = F.array_compact(F.array(*violations))
    passes_checks = ~F.col("base_failed") & (F.size(out_of_range) == 0)
    return joined.select(
        *metrics.columns,
        passes_checks.alias("kept"),
        out_of_range.alias("out_of_range"),
    )


def drop_low_quality(docs: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """Drop every row that has the id of a rejected text, and return the other rows unchanged."""
    return exclude_doc_ids(docs, assess_quality(docs, rule).where("NOT kept"))


def compute_thresholds(
    metrics: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the ``low`` and ``high`` thresholds for each ``lang``, ``source`` and ``signal``."""
    signals = metrics.select(
        "lang",
        "source",
        *(_signal_ratio(name, with_allowance=True).alias(name) for name in SIGNALS),
    )
    signal_values = signals.unpivot(
        ["lang", "source"], list(SIGNALS), "signal", "value"
    )
    source_keys = ["lang", "source", "signal"]
    language_keys = ["lang", "signal"]
    source_sketches = quantile_sketch.build_sketches(
        signal_values, source_keys, "value"
    )
    priors = quantile_sketch.rescale_sketches(
        quantile_sketch.merge(source_sketches, language_keys),
        language_keys,
        rule.prior_docs,
    )
    priors = materialize_and_free_shuffle(
        priors.withColumnRenamed("lang", "of_lang"), "language-sketches"
    )
    source_priors = (
        metrics.select("lang", "source")
        .distinct()
        .join(priors, F.expr("lang <=> of_lang"))
        .drop("of_lang")
    )
    sketches = quantile_sketch.merge(
        source_sketches.unionByName(source_priors), source_keys
    )
    quantiles = quantile_sketch.estimate_quantiles(
        sketches, source_keys, lower=rule.tail, median=0.5, upper=1 - rule.tail
    )

    # Quantiles in the same sketch bucket are indistinguishable, so floor each distance at one bucket width.
    lower, median, upper = map(F.col, ("lower", "median", "upper"))
    resolution = 2 * quantile_sketch.RELATIVE_ERROR * median
    low = F.when(
        F.col("signal") == _TWO_SIDED_SIGNAL,
        lower - rule.reach * F.greatest(median - lower, resolution),
    )
    high = upper + rule.reach * F.greatest(upper - median, resolution)
    return quantiles.select(
        *source_keys, low.otherwise(0.0).alias("low"), high.alias("high")
    )


def _signal_ratio(name: str, with_allowance: bool = False) -> Column:
    numerator, denominator, allowance = SIGNALS[name]
    return F.expr(
        f"({numerator} + {allowance if with_allowance else 0}) / greatest({denominator}, 1)"
    )


def _compute_batch_metrics(piece: pa.RecordBatch) -> pa.RecordBatch:
    texts = TextBuffer(piece["text"])
    words = texts.words()
    lines = texts.words(_NON_NEWLINE)

    def sum_per_text(spans: Spans, weights: np.ndarray) -> np.ndarray:
        return np.bincount(spans.owners, weights, len(texts)).astype(np.int64)

    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_duplicate_line = pd.Index(
        combine_hashes(lines.hashes, mix64(lines.owners))
    ).duplicated()

    trigram_starts, trigram_hashes = words.ngrams(3)
    repeat_starts = trigram_starts[
        pd.Index(
            combine_hashes(trigram_hashes, mix64(words.owners[trigram_starts]))
        ).duplicated(keep=False)
    ]
    in_repeated_trigram, has_digit = np.zeros((2, len(words.starts)), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True
    has_digit[
        np.searchsorted(words.ends, np.flatnonzero(texts.marks(_DIGITS)), "right")
    ] = True

    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_text(words, words.ends - words.starts)
        - texts.count(UTF8_CONTINUATION),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": sum_per_text(lines, has_word & is_duplicate_line),
        "n_repeat_words": sum_per_text(words, in_repeated_trigram),
        "n_lines": sum_per_text(lines, has_word),
        "n_capitals": texts.count(_CAPITALS),
        "n_numeric_words": sum_per_text(words, has_digit),
    }
    return pa.record_batch(
        {name: piece[name] for name in ("doc_id", "lang", "source")} | counts
    )
