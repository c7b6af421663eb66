"""Smith-Waterman local alignment of two word sequences."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its word range ``[start, end)`` in the passage."""
    score, item_end, end = _find_max_score_cell(item, passage)
    _, _, length = _find_max_score_cell(item[:item_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _find_max_score_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum score and the item and passage end offsets where it first occurs.

    Only one row of the scoring matrix is kept in memory. With a linear gap penalty, gaps along the
    row reduce to a running maximum, so each row update is vectorized.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, start=1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), item_end, passage_end)
    return best
