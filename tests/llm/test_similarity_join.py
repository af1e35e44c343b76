import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows
from touchline.llm import similarity_join
from touchline.llm.minhash import SimilarityRule
from touchline.llm.similarity_join import (
    drop_near_duplicates,
    compute_similarity_classes,
)


def compute_reference_classes(texts):
    """Return (doc ID, class ID, link count) for each text using brute-force pairwise Jaccard similarity."""
    word_lists = [split_words(text and text.lower()) for text in texts]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in word_lists
    ]
    class_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(left & right)
        if (
            intersection_size
            and intersection_size / (len(left) + len(right) - intersection_size) >= 0.8
        ):
            link_counts[left_id], link_counts[right_id] = (
                link_counts[left_id] + 1,
                link_counts[right_id] + 1,
            )
            min_class_id, max_class_id = sorted(
                (class_ids[left_id], class_ids[right_id])
            )
            class_ids = [
                min_class_id if class_id == max_class_id else class_id
                for class_id in class_ids
            ]
    return list(zip(range(len(texts)), class_ids, link_counts))


def generate_varied_corpus():
    rng = random.Random(1)
    words = generate_text(1, 600).split()

    def replace_random_words(original_words, num_replacements):
        positions = rng.sample(range(len(original_words)), num_replacements)
        return " ".join(
            str(rng.random()) if position in positions else word
            for position, word in enumerate(original_words)
        )

    near_duplicates = [
        replace_random_words(generate_text(2, 200).split(), rng.randrange(5))
        for _ in range(120)
    ]
    sliding_windows = [
        " ".join(words[start : start + 104]) for start in range(0, 400, 8)
    ]
    threshold_cases = [
        " ".join(generate_text(3, 104).split()[:length]) for length in (104, 84, 83)
    ]
    long_texts = [
        replace_random_words(generate_text(4, 60_000).split(), 100) for _ in range(2)
    ]
    duplicates = [
        generate_text(5, 40),
        generate_text(5, 40).upper().replace(" ", "\n "),
    ] * 40
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *near_duplicates,
        *sliding_windows,
        *threshold_cases,
        *long_texts,
        *duplicates,
        *(generate_text(n, 60) for n in range(10, 40)),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("part_docs", [10, 768])
def test_classes_and_link_counts_match_brute_force_reference(spark, part_docs):
    texts = generate_varied_corpus()
    assert collect_sorted_rows(
        compute_similarity_classes(
            create_documents_df(spark, texts), part_docs=part_docs
        )
    ) == compute_reference_classes(texts)


def test_skipping_connected_tiles_preserves_similarity_classes(spark):
    texts = generate_varied_corpus()
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, texts), part_docs=2
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(
        {(class_id,) for _, class_id, _ in compute_reference_classes(texts)}
    )


def test_row_replication_is_bounded_for_large_near_duplicate_group(spark, monkeypatch):
    row_counts = []
    original_in_tiles = similarity_join._in_tiles
    num_docs = 3000
    monkeypatch.setattr(
        similarity_join,
        "_in_tiles",
        lambda df: row_counts.append(df.count()) or original_in_tiles(df),
    )
    docs_df = create_documents_df(
        spark, [f"{generate_text(1, 100)} {doc_id}" for doc_id in range(num_docs)]
    )
    assert collect_sorted_rows(
        drop_near_duplicates(docs_df, part_docs=20), "doc_id"
    ) == [(0,)]
    # Each document is assigned to three tiles per band; comparing all 150 blocks pairwise would require 150.
    assert sum(row_counts) < 4 * SimilarityRule().bands * num_docs


def test_keeps_one_row_per_similarity_class(spark):
    text = generate_text(1, 100)
    unrelated_text = generate_text(2, 100)
    doc_ids, texts = zip(
        (5, text),
        *[(3, text + " more"), (9, text)] * 2,
        (None, text),
        (7, unrelated_text),
        (8, None),
    )
    deduplicated_rows = collect_sorted_rows(
        drop_near_duplicates(create_documents_df(spark, texts, doc_ids)),
        "doc_id",
        "text",
    )
    assert deduplicated_rows == [
        (None, text),
        (3, text + " more"),
        (7, unrelated_text),
        (8, None),
    ]


def test_rejects_too_few_bands_for_threshold():
    with pytest.raises(ValueError, match="more bands"):
        SimilarityRule(threshold=0.5)
