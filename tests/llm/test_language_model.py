import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    split_words,
)
from touchline.llm import jobs
from touchline.llm.language_model import (
    STEPS_PER_LOG10,
    LanguageModel,
    ModelOptions,
    score_texts,
    train_language_model,
)

END_TOKEN = None
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 150) for seed in range(12)),
    *["of the " * 200] * 3,
    generate_text(0, 150),
]
SCORING_TEXTS = [
    *TRAINING_TEXTS,
    generate_text(98, 30_000),
    "of the unseen of the",
    "ONE",
]
MULTI_SHARD_OPTIONS = ModelOptions(shard_tokens=500, head_words=20, common_words=6)


def tokens(text):
    return [*(word.encode().lower() for word in split_words(text)), END_TOKEN]


class ReferenceModel:
    """Pure Python reference model that applies the smoothing formula to n-gram and context counts."""

    def __init__(self, texts):
        self.ngrams, self.contexts = Counter(), Counter()
        for context, token in (ngram for text in texts for ngram in self.steps(text)):
            for start in range(len(context) + 1):
                self.ngrams[context[start:], token] += 1
                self.contexts[context[start:]] += 1
        self.vocabulary = {token for context, token in self.ngrams if not context}

    @staticmethod
    def steps(text):
        padded = (END_TOKEN, *tokens(text))
        return [
            (padded[max(index - 2, 0) : index], padded[index])
            for index in range(1, len(padded))
        ]

    def probability(self, context, token, options=ModelOptions()):
        ngram_count = self.ngrams[context, token]
        context_count = self.contexts[context]
        if not context:
            return (ngram_count + 1) / (context_count + len(self.vocabulary) + 1)
        pseudocount = (
            options.prior
            if len(context) == 1
            else options.borrowed * (self.contexts[context[1:]] + options.prior)
        )
        return (ngram_count + pseudocount * self.probability(context[1:], token)) / (
            context_count + pseudocount
        )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    return train_language_model(
        create_documents_df(spark, TRAINING_TEXTS),
        str(tmp_path_factory.mktemp("model")),
        MULTI_SHARD_OPTIONS,
    )


@pytest.fixture(scope="module")
def scores(spark, model):
    return collect_by_doc_id(
        score_texts(
            create_documents_df(spark, SCORING_TEXTS),
            LanguageModel.load(spark, model.folder),
        )
    )


def test_scores_match_reference_within_quantisation_error(model, scores):
    reference = ReferenceModel(TRAINING_TEXTS)
    assert model.shards > 4
    assert (model.tokens, model.distinct_tokens) == (
        reference.contexts[()],
        len(reference.vocabulary),
    )
    for doc_id, text in enumerate(SCORING_TEXTS):
        row, words = scores[doc_id], tokens(text)
        assert (row.n_tokens, row.n_known) == (
            len(words),
            sum(word in reference.vocabulary for word in words),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(reference.probability((), word)) for word in words)
        )
        expected_score = sum(
            math.log10(reference.probability(*ngram)) for ngram in reference.steps(text)
        )
        assert row.score == pytest.approx(
            expected_score, abs=1.5 * len(words) / STEPS_PER_LOG10
        )


@pytest.mark.parametrize(
    "context",
    [
        (END_TOKEN,),
        (END_TOKEN, b"of"),
        (b"of", b"the"),
        (b"unseen", b"of"),
        (b"of", b"unseen"),
    ],
)
def test_probabilities_sum_to_one(context):
    reference = ReferenceModel(TRAINING_TEXTS)
    assert sum(
        reference.probability(context, word)
        for word in [*reference.vocabulary, b"unseen"]
    ) == pytest.approx(1)


def test_sharding_does_not_change_scores(spark, scores, target):
    unsharded_scores = collect_by_doc_id(
        score_texts(
            create_documents_df(spark, SCORING_TEXTS),
            train_language_model(create_documents_df(spark, TRAINING_TEXTS), target),
        )
    )
    assert {doc_id: row.score for doc_id, row in unsharded_scores.items()} == {
        doc_id: row.score for doc_id, row in scores.items()
    }


def test_scoring_aggregates_by_id_and_drops_null_ids(spark, model):
    scored_df = score_texts(
        create_documents_df(
            spark, ["one", "one", "lost", "far"], [7, 7, None, -(2**63)]
        ),
        model,
    )
    assert {
        doc_id: row.n_tokens for doc_id, row in collect_by_doc_id(scored_df).items()
    } == {7: 4, -(2**63): 2}


def test_training_raises_if_model_exists(spark, model):
    with pytest.raises(FileExistsError):
        train_language_model(create_documents_df(spark, ["one"]), model.folder)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = jobs.language_model_scores(spark, medium_dir).filter("held_out")
    unigram_score, trigram_score = held_out_df.agg(
        F.sum("base_score"), F.sum("score")
    ).first()
    assert unigram_score * 0.95 < trigram_score < 0
