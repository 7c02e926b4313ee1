"""Banded local alignment (Smith-Waterman) of word sequences.

A *diagonal* is a text position minus the pattern position it is aligned with.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """An alignment score and the positions of the matched words in the pattern and the text."""

    score: int
    in_pattern: np.ndarray
    in_text: np.ndarray


def align(pattern: np.ndarray, text: np.ndarray, low: int, high: int) -> Alignment:
    """Return the best local alignment on diagonals ``low`` to ``high``, taking the first on ties."""
    low = max(low, 1 - len(pattern))
    high = min(high, len(text) - 1)
    width = max(high - low + 1, 0)
    # Cell (row, col) aligns pattern[row - 1] with text[row - 1 + low + col].
    scores = np.zeros((len(pattern) + 1, width + 1), np.int32)
    gap_penalties = GAP * np.arange(width, dtype=np.int32)
    for row, word in enumerate(pattern, 1):
        offset = row - 1 + low
        start = max(-offset, 0)
        stop = min(len(text) - offset, width)
        if start < stop:
            match_scores = np.where(
                text[offset + start : offset + stop] == word, MATCH, MISMATCH
            )
            prev_row = scores[row - 1]
            best = np.maximum(
                prev_row[start:stop] + match_scores,
                prev_row[start + 1 : stop + 1] + GAP,
            )
            # Subtracting the gap penalties reduces horizontal gap scoring to a cumulative maximum.
            penalties = gap_penalties[start:stop]
            scores[row, start:stop] = (
                np.maximum.accumulate(np.maximum(best, 0) - penalties) + penalties
            )

    row, col = divmod(int(scores.argmax()), width + 1)
    score, matches = int(scores[row, col]), []
    while cell_score := scores[row, col]:
        position = row - 1 + low + col
        is_match = pattern[row - 1] == text[position]
        if cell_score == scores[row - 1, col] + (MATCH if is_match else MISMATCH):
            row -= 1
            if is_match:
                matches.append((row, position))
        elif cell_score == scores[row - 1, col + 1] + GAP:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return Alignment(score, *np.array(matches[::-1], np.int64).reshape(-1, 2).T)


def find_seed_bands(
    diagonals: np.ndarray, min_seeds: int, max_drift: int
) -> Iterator[tuple[int, int]]:
    """Yield a band around each cluster of at least ``min_seeds`` seeds within ``max_drift`` diagonals."""
    diagonals = np.sort(diagonals)
    stops = np.searchsorted(diagonals, diagonals + max_drift, side="right")
    cluster_end = 0
    for start in np.flatnonzero(stops - np.arange(len(stops)) >= min_seeds):
        if start >= cluster_end:
            cluster_end = stops[start]
            yield int(diagonals[start]) - max_drift, int(
                diagonals[cluster_end - 1]
            ) + max_drift
