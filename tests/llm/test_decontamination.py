import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    create_df,
    generate_text,
)
from touchline.llm.alignment import MATCH, align
from touchline.llm.decontamination import LeakRule, drop_leaks, find_leaks, flag_leaks

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = generate_text(100, 30, line_words=30)
ESSAY = generate_text(101, 400)


def embed_in_text(passage):
    return f"Über — {generate_text(1, 200)} {passage} {generate_text(2, 200)}"


def edit_question(edit_fn):
    return " ".join(edit_fn(index, word) for index, word in enumerate(QUESTION.split()))


def find_leaks_brute_force(texts, items, rule=LeakRule()):
    leaks = []
    for doc_id, text in enumerate(texts):
        words = list(re.finditer(r"\w+", text.lower()))
        for item_id, item in enumerate(
            re.findall(r"\w+", item.lower()) for item in items
        ):
            raw_score, start, end = align(
                np.array(item), np.array([word[0] for word in words])
            )
            score = min(raw_score / (MATCH * min(len(item), rule.full_words)), 1)
            if score >= rule.min_score:
                leaks.append(
                    (doc_id, item_id, score, words[start].start(), words[end - 1].end())
                )
    return leaks


# Verbatim and intentionally perturbed copies of the benchmark items.
CONTAMINATED_TEXTS = {
    "verbatim": embed_in_text(QUESTION),
    "alone": QUESTION,
    "restyled": embed_in_text("“" + QUESTION.upper().replace(" ", "”,\n“")),
    "words changed": embed_in_text(
        edit_question(lambda index, word: "other" if index % 5 == 4 else word)
    ),
    "words added": embed_in_text(
        edit_question(
            lambda index, word: f"{word} indeed so" if index % 4 == 3 else word
        )
    ),
    "words lost": embed_in_text(
        edit_question(lambda index, word: "" if index % 6 == 5 else word)
    ),
    "part of a long item": embed_in_text(" ".join(ESSAY.split()[200:240])),
    "at the end of a long text": f"{generate_text(3, 200_000)} {QUESTION}",
}
CLEAN_TEXTS = [
    *EDGE_CASE_TEXTS,
    embed_in_text(" ".join(QUESTION.split()[:6])),
    embed_in_text(" ".join(sorted(QUESTION.split()))),
    generate_text(4, 900),
]


@pytest.fixture(scope="module")
def items(spark):
    return create_df(
        spark,
        [(10, QUESTION), (11, ESSAY), (12, None), (13, ""), (None, "a b c")],
        ITEMS_SCHEMA,
    )


@pytest.fixture(scope="module")
def flags(spark, items):
    return collect_by_doc_id(
        flag_leaks(
            create_documents_df(spark, [*CONTAMINATED_TEXTS.values(), *CLEAN_TEXTS]),
            items,
        )
    )


@pytest.mark.parametrize("number, kind", list(enumerate(CONTAMINATED_TEXTS)))
def test_contaminated_documents_are_flagged(flags, number, kind):
    assert flags[number].contaminated
    assert flags[number].item_id == (11 if kind == "part of a long item" else 10)


def test_scores_and_spans(flags):
    assert (
        CONTAMINATED_TEXTS["verbatim"][flags[0].start : flags[0].end] + "." == QUESTION
    )
    # Of the 30 words, 24 match, with 5 mismatches inside the aligned span.
    assert [flags[doc_id].score for doc_id in range(4)] == [1, 1, 1, (2 * 24 - 5) / 60]


def test_clean_documents_are_not_flagged(flags):
    assert {
        tuple(flags[len(CONTAMINATED_TEXTS) + n])[1:] for n in range(len(CLEAN_TEXTS))
    } == {(False, 0, None, None, None)}


def test_detects_item_with_high_document_frequency(spark, items):
    edited_text = edit_question(lambda index, word: "other" if index % 5 == 4 else word)
    docs = create_documents_df(
        spark,
        [f"{edited_text} {doc_id}" for doc_id in range(300)]
        + [QUESTION, generate_text(5, 50)],
    )
    assert sorted(row.doc_id for row in find_leaks(docs, items).collect()) == list(
        range(301)
    )


def test_shared_passage_matches_every_item_containing_it(spark):
    shared_passage = generate_text(6, 80)
    item_texts = [
        f"{shared_passage} {generate_text(200 + item_id, 12 if item_id == 7 else 20)}"
        for item_id in range(40)
    ]
    doc_texts = [
        embed_in_text(shared_passage),
        embed_in_text(item_texts[30]),
        generate_text(7, 300),
    ]
    leaks = find_leaks(
        create_documents_df(spark, doc_texts),
        create_df(spark, enumerate(item_texts), ITEMS_SCHEMA),
    ).collect()
    assert len(leaks) == 80
    assert sorted(map(tuple, leaks)) == find_leaks_brute_force(doc_texts, item_texts)


def test_detects_leak_with_seeds_only_in_shared_prefix(spark):
    prefix = generate_text(8, 20)
    suffixes = [
        [f"own{item_id}x{index}" for index in range(30 if item_id else 25)]
        for item_id in range(9)
    ]
    item_texts = [" ".join([prefix, *suffix]) for suffix in suffixes]
    # Replace every third word of the suffix so that no item-specific trigram remains intact.
    edited_text = " ".join(
        [
            prefix,
            *(
                "other" if index % 3 == 0 else word
                for index, word in enumerate(suffixes[5])
            ),
        ]
    )
    doc_texts = [
        embed_in_text(edited_text),
        f"{generate_text(9, 70)} {embed_in_text(edited_text)}",
        embed_in_text(prefix),
    ]
    leaks = find_leaks(
        create_documents_df(spark, doc_texts),
        create_df(spark, enumerate(item_texts), ITEMS_SCHEMA),
    ).collect()
    assert sorted((row.doc_id, row.item_id) for row in leaks) == [(0, 5), (1, 5)]
    assert sorted(map(tuple, leaks)) == find_leaks_brute_force(doc_texts, item_texts)


def test_duplicate_benchmark_items_are_all_reported(spark):
    duplicate_items_df = create_df(spark, enumerate([QUESTION] * 20), ITEMS_SCHEMA)
    leaks = find_leaks(
        create_documents_df(spark, [embed_in_text(QUESTION)]), duplicate_items_df
    ).collect()
    assert sorted(row.item_id for row in leaks) == list(range(20))


def test_drops_leaks_with_null_or_duplicate_ids(spark, items):
    docs = create_documents_df(
        spark,
        [QUESTION, QUESTION, QUESTION, "fine", "fine", None],
        [None, 1, 1, 2, 2, 3],
    )
    assert sorted(row.doc_id for row in drop_leaks(docs, items).collect()) == [2, 2, 3]


def test_empty_benchmark_returns_no_leaks(spark):
    assert (
        find_leaks(
            create_documents_df(spark, [QUESTION]), create_df(spark, [], ITEMS_SCHEMA)
        ).collect()
        == []
    )
