"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs (Satuluri and Parthasarathy, 2012)."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.words import TextBuffer, mix64

# Only the low 16 bits of each MinHash value are kept, giving a collision probability of 1 in 65,536.
SIGNATURE_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class SimilarityRule:
    """MinHash LSH settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-grams is at least ``threshold``.

    A pair is a candidate if its signatures agree on all ``band_values`` values in any of the ``bands`` bands.
    The signatures are then compared ``step`` values at a time, and the pair is pruned as soon as its
    probability of reaching the threshold falls below ``tolerance``. With the defaults, the false negative
    rate is about 1 in 2,000 at a similarity of exactly 0.8, and negligible at 0.85 and above. There are
    no false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_values: int = 5
    step: int = 24
    tolerance: float = 1e-4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if (1 - self.threshold**self.band_values) ** self.bands > self.tolerance:
            raise ValueError(
                "These bands would miss more than the tolerance; take more bands or shorter ones"
            )

    @property
    def n_values(self) -> int:
        return self.bands * self.band_values

    @cached_property
    def checkpoints(self) -> list[tuple[int, int]]:
        """Pruning checkpoints as (values compared, minimum matches required to keep the pair) tuples."""
        return [
            (
                n_compared,
                sum(
                    prob < self.tolerance
                    for prob in compute_posterior_probabilities(
                        n_compared, self.threshold
                    )[:-1]
                ),
            )
            for n_compared in [
                *range(self.step, self.n_values, self.step),
                self.n_values,
            ]
        ]


def compute_posterior_probabilities(n_compared: int, threshold: float) -> list[float]:
    """Return the probability that the similarity reaches ``threshold`` given 0, 1, ..., ``n_compared`` matches.

    With a uniform prior, m matching values give a Beta(m + 1, n_compared - m + 1) posterior, whose upper
    tail equals the binomial probability of at most m successes in ``n_compared + 1`` trials.
    """
    trials = n_compared + 1
    binomial_pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return list(accumulate(binomial_pmf))


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``shingle_size``-word shingles.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words
    produces a single shingle, or none if it has no words.
    """
    words = TextBuffer(pc.utf8_lower(texts)).words()
    starts, ngrams = words.ngrams(shingle_size)
    shingle_sets = []
    for text_idx, shingles in enumerate(
        np.split(ngrams, np.searchsorted(starts, words.bounds[1:-1]))
    ):
        if len(shingles):
            shingles.sort()
            shingle_sets.append(
                shingles[np.append(True, shingles[1:] != shingles[:-1])]
            )
        else:
            word_hashes = words.hashes[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ]
            shingle_sets.append(
                np.cumsum(mix64(word_hashes + mix64(np.arange(len(word_hashes)))))[-1:]
            )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], n_values: int) -> np.ndarray:
    """Return one row of MinHash values per shingle set. Every set must be non-empty."""
    min_hashes = np.empty((n_values, len(shingle_sets)), np.uint32)
    if shingle_sets:
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        shingles = mix64(np.concatenate(shingle_sets)).astype(np.uint32)
        offsets = np.cumsum(sizes) - sizes
        permuted = np.empty_like(shingles)
        for row, (multiplier, mask) in zip(
            min_hashes, mix64(np.arange(1, n_values + 1)).view(np.uint32).reshape(-1, 2)
        ):
            np.multiply(
                np.bitwise_xor(shingles, mask, out=permuted),
                multiplier | 1,
                out=permuted,
            )
            np.minimum.reduceat(permuted, offsets, out=row)
    return min_hashes.T.astype(SIGNATURE_DTYPE, order="C")


def prune_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, rule: SimilarityRule
) -> np.ndarray:
    """Compare signature rows ``left`` and ``right`` incrementally, and return the indices of unpruned pairs."""
    active_idx = np.arange(len(left))
    match_counts = np.zeros(len(left), np.int64)
    start = 0
    for end, min_matches in rule.checkpoints:
        columns = signatures[:, start:end]
        match_counts = match_counts + np.count_nonzero(
            columns[left[active_idx]] == columns[right[active_idx]], axis=1
        )
        active_idx = active_idx[match_counts >= min_matches]
        match_counts = match_counts[match_counts >= min_matches]
        start = end
    return active_idx
