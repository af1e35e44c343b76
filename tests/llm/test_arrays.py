"""The array code that runs inside tasks, against plain Python."""

import bisect
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from touchline.llm import minhash, noisy_or, stream_vbyte
from touchline.llm.alignment import GAP, MATCH, MISMATCH, align
from touchline.llm.elias_fano import EliasFano, PackedInts
from touchline.llm.ngram_trie import Trie, build_trie_levels, write_trie
from touchline.llm.packets import Packer, unpack
from touchline.llm.tasks import rebatch_by_group
from touchline.llm.words import TextBuffer

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(st.lists(st.text("ab \n\t\x00é日", max_size=40)))
def test_words_are_equal_exactly_when_their_hashes_are(texts):
    words = TextBuffer(pa.array(texts, pa.string())).words()
    expected = [
        (number, word)
        for number, text in enumerate(texts)
        for word in split_words(text)
    ]
    starts, ends = words.character_spans(*[np.arange(len(expected))] * 2)
    assert [
        (owner, texts[owner][start:end])
        for owner, start, end in zip(words.owners, starts, ends)
    ] == expected
    spellings = [word for _, word in expected]
    assert (
        len(set(zip(spellings, words.hashes)))
        == len(set(spellings))
        == len(set(words.hashes))
    )


@deterministic_settings
@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 6))
def test_no_group_is_parted(keys, batch_rows):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_rows)
    regrouped = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert sum(regrouped, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in regrouped) == len(set(keys))


@deterministic_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(2**24 - 2, 2**24)))
def test_packets_round_trip(values):
    assert (
        unpack(pa.array([Packer()(np.array(values, np.int64))] * 2)).tolist()
        == values * 2
    )


@deterministic_settings
@given(st.lists(st.integers(-(2**54), 2**54)))
def test_packed_integers_round_trip(values):
    assert (
        PackedInts(PackedInts.pack(np.array(values, np.int64)))[
            np.arange(len(values))
        ].tolist()
        == values
    )


@deterministic_settings
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 2)).map(sorted),
    st.randoms(use_true_random=False),
)
def test_elias_fano_access_and_successor(values, draw):
    sequence = EliasFano(EliasFano.pack(np.array(values, np.int64)))
    assert sequence[np.arange(len(values))].tolist() == values
    targets = [
        0,
        150,
        2**63 - 2,
        *values,
        *(value + 1 for value in values if value < 300),
    ]
    begin, end = sorted(draw.randint(0, len(values)) for _ in range(2))
    found = sequence.successor(
        np.array(targets), np.full(len(targets), begin), np.full(len(targets), end)
    )
    assert found.tolist() == [
        bisect.bisect_left(values, target, begin, end) for target in targets
    ]


def test_elias_fano_is_near_its_size_bound():
    values = np.sort(np.random.default_rng(1).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(EliasFano.pack(values)) / len(values) < 12.1


def test_trie_finds_the_count_of_every_prefix_and_nothing_else(tmp_path):
    draw = np.random.default_rng(2)
    stored = draw.integers(0, 12, (3, 400)) * 1000
    asked = draw.integers(0, 14, (3, 900)) * 1000
    keys, levels = build_trie_levels(stored, np.ones(400, np.int64))
    write_trie(
        f"file:{tmp_path}/trie",
        keys,
        levels,
        [level.counts.astype(int) for level in levels],
    )
    for depth, (reached, values) in enumerate(
        Trie(f"file:{tmp_path}/trie").walk(asked), 1
    ):
        counts = [
            (stored[:depth].T == path[:depth]).all(axis=1).sum() for path in asked.T
        ]
        assert dict(zip(reached, values)) == {
            number: count for number, count in enumerate(counts) if count
        }


@deterministic_settings
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65535, 65536, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trip(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


def test_stream_vbyte_layout():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


def _reference_alignment_score(item, passage):
    table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, one in enumerate(item):
        for j, other in enumerate(passage):
            paired = table[i][j] + (MATCH if one == other else MISMATCH)
            table[i + 1][j + 1] = max(
                0, paired, table[i][j + 1] + GAP, table[i + 1][j] + GAP
            )
    return max(map(max, table))


@deterministic_settings
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_alignment_equals_the_full_table(item, passage):
    points, start, end = align(np.array(item), np.array(passage))
    assert (
        points
        == _reference_alignment_score(item, passage)
        == _reference_alignment_score(item, passage[start:end])
    )


def test_posterior_is_the_tail_of_a_beta_distribution():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for agreed in (0, 14, 20, 24):
        density = grid**agreed * (1 - grid) ** (24 - agreed)
        tail = density[grid >= 0.8].sum() / density.sum()
        assert minhash.compute_posterior_probabilities(24, 0.8)[
            agreed
        ] == pytest.approx(tail, rel=1e-4)


@pytest.mark.parametrize("shared, least, most", [(160, 0.997, 1), (100, 0, 0.01)])
def test_pruning_keeps_pairs_at_the_threshold_and_drops_distant_ones(
    shared, least, most
):
    rule = minhash.SimilarityRule()
    own = (200 - shared) // 2
    unions = np.random.default_rng(3).integers(0, 2**63, (2000, 200)).astype(np.uint64)
    values = minhash.compute_signatures(
        [*unions[:, own:], *unions[:, :-own]], rule.n_values
    )
    assert (values[:2000] == values[2000:]).mean() == pytest.approx(
        shared / 200, abs=0.005
    )
    assert (
        least
        <= len(
            minhash.prune_candidate_pairs(
                values, np.arange(2000), np.arange(2000, 4000), rule
            )
        )
        / 2000
        <= most
    )


def test_noisy_or_gradient_is_the_slope_of_its_likelihood():
    draw = random.Random(4)
    instances, features = np.array(
        [(draw.randrange(9), draw.randrange(3)) for _ in range(12)]
    ).T
    owners = np.arange(9) // 3
    repeats = np.arange(9) % 2 + 1
    labels, counts_for, log_sizes = np.array([[1, 0, 1], [1, 2.5, 1], [0.5, 2, -1]])
    bags = noisy_or.Bags(
        instances, features, owners, repeats, labels == 1, counts_for, log_sizes
    )

    def loss(parameters):
        dilution, bias, leak = parameters[3:]
        logits = [
            bias
            - dilution * log_sizes[i // 3]
            + parameters[features[instances == i]].sum()
            for i in range(9)
        ]
        quiet = [1 / (1 + math.exp(logit)) for logit in logits]
        none_fires = (np.array(quiet) ** repeats).reshape(3, 3).prod(axis=1) / (
            1 + math.exp(leak)
        )
        return -(
            bags.weights * np.log(np.where(bags.labels, 1 - none_fires, none_fires))
        ).sum()

    at = np.array([0.3, 1.2, 0.0, 0.4, -2.0, -3.0])
    slopes = [(loss(at + step) - loss(at - step)) / 2e-6 for step in np.eye(6) * 1e-6]
    assert noisy_or.compute_gradient(bags, at[:3], *at[3:]) == pytest.approx(
        slopes, rel=1e-5
    )
