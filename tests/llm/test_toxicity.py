import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    create_df,
    generate_text,
)
from tests.support import collect_sorted_rows
from touchline.llm import jobs
from touchline.llm.toxicity import (
    TrainingOptions,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic insults used as test data.
INSULTS = ["grumplish", "zörkface", "snarglewit"]


def generate_toxic_text(seed):
    return f"{generate_text(seed, 40, 8)} {generate_text(-seed, 3)[:-1]} {INSULTS[seed % 3]}! {generate_text(seed + 5000, 40, 8)}"


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 84, 8)
        for n in range(300)
    ] + EDGE_CASE_TEXTS
    labels = [(n, int(n % 5 == 0)) for n in range(302)] + [
        (5, 0),
        (303, None),
        (None, 1),
        (999, 1),
    ]
    return create_documents_df(spark, texts), create_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    texts = [
        "Déjà vu 🙂. You ZÖRKFACE, you! All well here.\nSuch snarglewits",
        f"{generate_text(901, 100_000)}\nso grumplish",
        generate_text(902, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    scored_docs = collect_by_doc_id(
        score_toxicity(create_documents_df(spark, texts), model)
    )
    flagged_sentences = [
        [text[span.start : span.end] for span in scored_docs[doc_id].offending]
        for doc_id, text in enumerate(texts)
    ]
    assert flagged_sentences == [
        ["You ZÖRKFACE, you", "Such snarglewits"],
        ["so grumplish"],
        *[[]] * (len(texts) - 2),
    ]
    assert scored_docs[0].score == pytest.approx(
        1 - np.prod([1 - span.score for span in scored_docs[0].offending]), abs=1e-3
    )
    assert scored_docs[3].score == scored_docs[4].score == 0


def test_drop_toxic_filters_rows_with_same_id_independently(spark, model):
    docs_df = create_documents_df(
        spark, ["grumplish", "fine", "fine", None, "grumplish"], [1, 1, 1, None, None]
    )
    assert collect_sorted_rows(drop_toxic(docs_df, model), "doc_id", "text") == [
        (None, None),
        (1, "fine"),
        (1, "fine"),
    ]


def test_training_on_bounded_sample_is_independent_of_partitioning(spark, examples):
    docs_df, labels_df = examples
    options = TrainingOptions(sample_bytes=60_000)
    baseline_model, repartitioned_model = (
        train_toxicity(df, labels_df, options)
        for df in (docs_df, docs_df.union(docs_df).repartition(3))
    )
    assert len(baseline_model.features) and (
        baseline_model.weights.tolist(),
        baseline_model.bias,
    ) == (repartitioned_model.weights.tolist(), repartitioned_model.bias)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_learns_no_features(spark, label):
    docs_df = create_documents_df(
        spark, [generate_text(1, 30), generate_text(2, 30), None]
    )
    model = train_toxicity(
        docs_df,
        create_df(spark, [(doc_id, label) for doc_id in range(3)], LABELS_SCHEMA),
    )
    assert not len(model.features)
    assert [
        round(score)
        for _, score in collect_sorted_rows(
            score_toxicity(docs_df, model), "doc_id", "score"
        )
    ] == [label, label, 0]


def test_held_out_f1_score(spark, medium_dir):
    held_out_df = jobs.sentence_toxicity(spark, medium_dir).filter("held_out")
    predictions_and_labels = collect_sorted_rows(
        held_out_df.join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"),
        "predicted",
        "toxic",
    )
    assert (
        2 * predictions_and_labels.count((1, 1)) / sum(map(sum, predictions_and_labels))
        >= 0.9
    )
