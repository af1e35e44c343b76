"""Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its alignment's start index into this many low bits, and its score into the high bits.
# Taking the maximum of cells then propagates the start index, so no traceback matrix is needed.
_START_BITS = 32


class Alignment(NamedTuple):
    """The raw score of an alignment and the word range ``[start, end)`` it covers in the passage."""

    points: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment in ``O(len(item) * len(passage))`` time and ``O(len(passage))`` memory."""
    columns = np.arange(len(passage) + 1)
    gap_penalties = columns * (GAP << _START_BITS)
    row, best = columns, Alignment(0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        row = np.maximum(row + (GAP << _START_BITS), columns)
        np.maximum(row[1:], diagonal, out=row[1:])
        # The gap penalty is linear, so the best run of gaps ending at each cell is a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        points, start = divmod(int(row[end]), 1 << _START_BITS)
        if points > best.points:
            best = Alignment(points, start, end)
    return best
