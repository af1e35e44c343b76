"""Word-level cache that avoids tokenizing the same word repeatedly.

In the byte-level BPE pre-tokenizer regex, a space before a non-whitespace character always starts a new
match, and the preceding text splits as if the input ended there. A text can therefore be split at those
spaces and encoded by concatenating the token ids of its words. Most words are cache hits.
"""

from collections.abc import Callable
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.words import lengths_to_offsets

ID_DTYPE = np.dtype("<u4")

# Maps each input string to its list of token ids.
Encoder = Callable[[list[str]], pa.LargeListArray]

# Control characters, space, and the UTF-8 lead bytes of all other whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_ENTRY_OVERHEAD_BYTES = 120


class WordCache:
    """Cache of token ids by word, limited to roughly ``capacity`` bytes."""

    def __init__(self, capacity: int = 128 << 20):
        self._capacity = capacity
        self._ids: dict[bytes, bytes] = {}
        self._size = 0

    def encode(self, texts: pa.Array, encoder: Encoder) -> pa.LargeListArray:
        """Return the token ids of each text, calling ``encoder`` only for cache misses."""
        if self._size > self._capacity:
            self._evict()
        words, text_offsets = _split_before_words(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        token_ids = list(map(self._ids.get, distinct_words))
        if misses := [i for i, ids in enumerate(token_ids) if ids is None]:
            for i, ids in zip(
                misses,
                serialize_id_lists(
                    encoder([distinct_words[i].decode() for i in misses])
                ),
            ):
                token_ids[i] = ids
            self._remember({distinct_words[i]: token_ids[i] for i in misses})

        offsets = lengths_to_offsets(
            np.fromiter(map(len, token_ids), np.int64) // ID_DTYPE.itemsize
        )
        ids_by_word = pa.LargeListArray.from_arrays(
            offsets, np.frombuffer(b"".join(token_ids), ID_DTYPE)
        )
        return concat_lists(ids_by_word.take(dict_encoded.indices), text_offsets)

    def _remember(self, entries: dict[bytes, bytes]) -> None:
        self._ids.update(entries)
        self._size += (
            sum(map(len, entries))
            + sum(map(len, entries.values()))
            + _ENTRY_OVERHEAD_BYTES * len(entries)
        )

    def _evict(self) -> None:
        """Evict the newer half of the entries, since frequent words tend to be inserted first."""
        oldest_entries = dict(islice(self._ids.items(), len(self._ids) // 2))
        self._ids, self._size = {}, 0
        self._remember(oldest_entries)


@lru_cache(maxsize=1)
def worker_cache(vocabulary_digest: str) -> WordCache:
    """Return this Python worker's cache, which is reused across tasks until the vocabulary changes."""
    return WordCache()


def concat_lists(lists: pa.LargeListArray, offsets: np.ndarray) -> pa.LargeListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.LargeListArray.from_arrays(
        lists.offsets.to_numpy()[offsets], lists.values
    )


def serialize_id_lists(lists: pa.LargeListArray) -> list[bytes]:
    """Serialize each list of token ids to bytes as ``ID_DTYPE``."""
    content = lists.values.to_numpy().astype(ID_DTYPE, copy=False).tobytes()
    return [
        content[start:end]
        for start, end in pairwise(
            (lists.offsets.to_numpy() * ID_DTYPE.itemsize).tolist()
        )
    ]


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including their leading spaces, and each text's offsets into that array."""
    content = b"".join(texts.cast(pa.large_binary()).to_pylist())
    data = np.frombuffer(content, np.uint8)
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_starts] = True
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[
        spaces[~(_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]] | is_boundary[spaces + 1])]
    ] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )
    return words, np.searchsorted(offsets, text_starts)
