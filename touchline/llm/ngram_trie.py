"""An Elias-Fano trie of n-grams in a memory-mapped file, based on Pibiri and Venturini (2017).

The first level is the sorted list of word keys, and a word's index in it is its id. Each deeper level
stores the children of all nodes in the previous level as

- ``pointers``: the start offset of each parent's children, which is a monotone sequence;
- ``ids``: each child's word id plus the last entry before its parent's range, which makes these
  monotone too. A child is found by a successor search for its id relative to that context.

Every level also stores one packed integer per node in ``values``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from touchline.llm import files
from touchline.llm.elias_fano import EliasFano, PackedInts
from touchline.llm.words import lengths_to_offsets


@dataclass(frozen=True)
class TrieLevel:
    """An unpacked trie level: each node's parent, word id and total path count."""

    parents: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def build_trie_levels(
    paths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, list[TrieLevel]]:
    """Build the sorted keys and trie levels from ``paths`` (one row of word keys per level) and their counts."""
    word_ids, keys = pd.factorize(paths.reshape(-1), sort=True)
    path_nodes, *deeper_word_ids = word_ids.reshape(paths.shape)
    levels = [
        TrieLevel(
            np.zeros(len(keys), int),
            np.arange(len(keys)),
            np.bincount(path_nodes, counts, len(keys)),
        )
    ]
    for level_word_ids in deeper_word_ids:
        edges, path_nodes = np.unique(
            path_nodes * len(keys) + level_word_ids, return_inverse=True
        )
        levels.append(
            TrieLevel(*np.divmod(edges, len(keys)), np.bincount(path_nodes, counts))
        )
    return keys, levels


def write_trie(
    uri: str,
    keys: np.ndarray,
    levels: Sequence[TrieLevel],
    values: Sequence[np.ndarray],
) -> None:
    """Pack the output of ``build_trie_levels`` with one integer value per node and write it to ``uri``."""
    arrays = {"keys": EliasFano.pack(keys)}
    for depth, level in enumerate(levels):
        arrays[f"values{depth}"] = PackedInts.pack(values[depth])
        if depth:
            fan_out = np.bincount(level.parents, minlength=len(levels[depth - 1].words))
            is_first_child = np.diff(level.parents, prepend=-1) > 0
            deltas = np.where(
                is_first_child, level.words, np.diff(level.words, prepend=0)
            )
            arrays[f"pointers{depth}"] = EliasFano.pack(lengths_to_offsets(fan_out))
            arrays[f"ids{depth}"] = EliasFano.pack(lengths_to_offsets(deltas))
    files.write_arrays(uri, arrays)


class Trie:
    """A packed trie, memory-mapped for lookups."""

    def __init__(self, uri: str):
        arrays = files.memory_map_arrays(uri)
        keys = EliasFano(arrays["keys"])
        self._keys = pd.Index(keys[np.arange(len(keys))])
        self._values = [
            PackedInts(packed)
            for name, packed in arrays.items()
            if name.startswith("values")
        ]
        self._pointers = [
            EliasFano(packed)
            for name, packed in arrays.items()
            if name.startswith("pointers")
        ]
        self._ids = [
            EliasFano(packed)
            for name, packed in arrays.items()
            if name.startswith("ids")
        ]

    def walk(self, paths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each level, yield the indices of the paths that match up to it and their node values."""
        nodes = self._keys.get_indexer(paths[0])
        active_paths = np.flatnonzero(nodes >= 0)
        nodes = nodes[active_paths]
        yield active_paths, self._values[0][nodes]
        for keys, pointers, ids, values in zip(
            paths[1:], self._pointers, self._ids, self._values[1:]
        ):
            word_ids = self._keys.get_indexer(keys[active_paths])
            in_vocab = np.flatnonzero(word_ids >= 0)
            matched, nodes = _find_children(
                pointers, ids, nodes[in_vocab], word_ids[in_vocab]
            )
            active_paths = active_paths[in_vocab[matched]]
            yield active_paths, values[nodes]


def _find_children(
    pointers: EliasFano, ids: EliasFano, parents: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices of the (parent, word) pairs that exist, and their child nodes. Node i is ``ids[i + 1]``."""
    starts = pointers[parents]
    ends = pointers[parents + 1]
    targets = ids[starts] + word_ids
    positions = ids.successor(targets, starts + 1, ends + 1)
    matched = np.flatnonzero(
        (positions <= ends) & (ids[np.minimum(positions, ends)] == targets)
    )
    return matched, positions[matched] - 1
