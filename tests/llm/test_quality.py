import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    create_df,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows
from touchline.llm import quantile_sketch
from touchline.llm.quality import assess_quality, drop_low_quality


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_counts_match_python_reference(spark):
    rng = random.Random(1)
    half_repeated = " ".join([*map(str, range(30)), *"abcdefghijklmno" * 2])
    random_texts = [
        "".join(rng.choices("aé# \n", k=length)) for length in range(0, 600, 7)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        half_repeated[2:],
        generate_text(2, 300_000),
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(assess_quality(create_documents_df(spark, texts)), *columns)
        == expected
    )


def test_outlier_detection_is_relative_to_language_and_source(spark):
    def generate_table_text(seed):
        return generate_text(seed, 100 + seed).replace(" ", "| ")

    generators = {
        ("en", "news"): lambda seed: generate_text(seed, 100 + seed),
        ("en", "tables"): generate_table_text,
        (None, None): generate_table_text,
    }
    rows = [
        (generate(seed), *group)
        for group, generate in generators.items()
        for seed in range(20 if generate is generate_table_text else 300)
    ]
    rows += [(generate_table_text(7), *group) for group in generators] + [
        (generate_text(7, 200).upper(), "en", "tiny")
    ]
    schema = "doc_id long, text string, lang string, source string"
    assessments = collect_by_doc_id(
        assess_quality(
            create_df(
                spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
            )
        )
    )
    rejected = {
        doc_id: row.out_of_range for doc_id, row in assessments.items() if not row.kept
    }
    assert rejected == {340: ["symbols"], 343: ["capitals"]}


def test_drop_low_quality_preserves_duplicate_rows(spark):
    docs_df = create_documents_df(
        spark, [generate_text(1, 80)] * 4 + ["short", None], [1, 1, 2, None, 3, 4]
    )
    assert collect_sorted_rows(drop_low_quality(docs_df), "doc_id") == [
        (None,),
        (1,),
        (1,),
        (2,),
    ]


def test_quantile_sketches_merge_exactly_and_stay_within_error_bound(spark):
    values = np.random.default_rng(1).lognormal(0, 3, 5000)
    values_df = create_df(
        spark,
        [(0, n % 7, value) for n, value in enumerate(values.tolist())],
        "key int, part int, x double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(values_df, ["key", "part"], "x"), ["key"]
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quantile_sketch.build_sketches(values_df, ["key"], "x")
    )
    _, count, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, ["key"], low=0.01, middle=0.5, high=0.99
    ).first()
    assert count == 5000
    assert estimates == pytest.approx(
        np.quantile(values, [0.01, 0.5, 0.99], method="inverted_cdf"), rel=0.01
    )
