"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_class(members: bytes) -> bytes:
    """Build a lookup table for ``TextBuffer.marks`` that matches the given bytes."""
    return bytes(value in members for value in range(256))


NON_WHITESPACE = byte_class(
    bytes(value for value in range(256) if not bytes([value]).isspace())
)
LETTER_OR_DIGIT = byte_class(
    bytes(value for value in range(256) if value >= 0x80 or bytes([value]).isalnum())
)
UTF8_CONTINUATION = byte_class(bytes(range(0x80, 0xC0)))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return left * _GOLDEN_RATIO + right


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation and symbols with spaces, preserving character offsets."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )


class TextBuffer:
    """Non-null texts packed into one UTF-8 buffer. Text i starts at ``bounds[i]`` and is followed by a line feed."""

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.bounds = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1)
        # Pad the buffer so that eight bytes can be read at any position.
        self.buffer = b"\n".join([*encoded, b"\n" * 8])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def marks(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``byte_class`` table."""
        return np.frombuffer(self.buffer.translate(table), bool)

    def count(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that match ``table``, which must exclude the line feed."""
        return np.diff(np.searchsorted(np.flatnonzero(self.marks(table)), self.bounds))

    def words(self, table: bytes = NON_WHITESPACE) -> "Spans":
        """Find the maximal runs of bytes that match ``table``, which must exclude the line feed."""
        boundaries = np.flatnonzero(np.diff(self.marks(table), prepend=False))
        return Spans(self, boundaries[0::2].copy(), boundaries[1::2].copy())

    def load(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read ``lengths`` bytes (at most eight) at each position as a little-endian integer."""
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=1)
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a ``TextBuffer``, in ascending order."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """Span offsets per text: text i contains spans ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""
        return np.searchsorted(self.starts, self.texts.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text that contains each span."""
        return np.repeat(np.arange(len(self.texts)), np.diff(self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        """64-bit hash of the full contents of each span."""
        lengths = self.ends - self.starts
        hashes = mix64(self.texts.load(self.starts, lengths))
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, n_tail_blocks)
        offsets = 8 * (positions_within_runs(n_tail_blocks) + 1)
        tail_hashes = mix64(
            self.texts.load(
                self.starts[span_indices] + offsets, lengths[span_indices] - offsets
            )
            + mix64(offsets)
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return hashes + lengths.view(np.uint64)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first span index and the hash of each n-gram of ``size`` spans within a single text."""
        count = max(len(self.starts) - size + 1, 0)
        hashes = self.hashes[:count]
        for offset in range(1, size):
            hashes = combine_hashes(hashes, self.hashes[offset : offset + count])
        start_indices = np.flatnonzero(self.owners[:count] == self.owners[size - 1 :])
        return start_indices, hashes[start_indices]

    def group_starts(self, split_offsets: np.ndarray) -> np.ndarray:
        """Split spans into groups at text boundaries and the given byte offsets; return each group's first index."""
        start_indices = np.unique(
            np.concatenate([self.bounds, np.searchsorted(self.starts, split_offsets)])
        )
        return start_indices[:-1]

    def character_spans(
        self, first_spans: np.ndarray, last_spans: np.ndarray
    ) -> np.ndarray:
        """Return the starts of ``first_spans`` and the ends of ``last_spans`` as code point offsets in their text."""
        byte_offsets = np.stack(
            [
                self.texts.bounds[self.owners[first_spans]],
                self.starts[first_spans],
                self.ends[last_spans],
            ]
        )
        char_offsets = byte_offsets - np.searchsorted(
            np.flatnonzero(self.texts.marks(UTF8_CONTINUATION)), byte_offsets
        )
        return char_offsets[1:] - char_offsets[0]
