"""Smith-Waterman local alignment of two sequences of word hashes."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and the corresponding span of the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment, computing the scoring matrix one row at a time."""
    # Each cell is encoded as score * `scale` + alignment start offset, so no traceback is
    # needed.
    scale = len(passage) + 1
    initial_row = np.arange(scale)
    gap_penalties = GAP * scale * initial_row
    row, best = initial_row.copy(), initial_row.copy()
    for word in query:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row[1:] = np.maximum(
            np.maximum(diagonal, row[1:] + GAP * scale), initial_row[1:]
        )
        # The gap penalty is linear, so horizontal gaps reduce to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int((best // scale).argmax())
    return Alignment(*divmod(int(best[end]), scale), end)
