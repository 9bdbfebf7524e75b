"""Smith-Waterman local alignment of two word sequences, inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1
# A cell holds its score above these bits, and in them the column at which its alignment starts.
_START_BITS = 32


class Alignment(NamedTuple):
    """The ``score`` of aligning part of a query with the words ``start`` to ``end - 1`` of a target."""

    score: int
    start: int
    end: int


def smith_waterman(query: np.ndarray, target: np.ndarray) -> Alignment:
    """The best local alignment; of equals, the one that ends first in the query.

    Only one row of the matrix is kept. Gaps cost the same for each word, so those along a row are a running maximum.
    """
    fresh = np.arange(len(target) + 1, dtype=np.int64)
    match, mismatch, gap = (points << _START_BITS for points in (MATCH, MISMATCH, GAP))
    gaps = fresh * gap
    row, best = fresh.copy(), Alignment(0, 0, 0)
    for word in query:
        row[1:] = np.maximum(
            row[:-1] + np.where(target == word, match, mismatch), row[1:] + gap
        )
        row = np.maximum.accumulate(np.maximum(row, fresh) - gaps) + gaps
        end = int(row.argmax())
        score, start = divmod(int(row[end]), 1 << _START_BITS)
        if score > best.score:
            best = Alignment(score, start, end)
    return best


def align_near(
    query: np.ndarray, target: np.ndarray, diagonals: np.ndarray
) -> Alignment:
    """The best alignment within one query length of the places in ``target`` where seeds suggest the query starts."""
    places = np.unique(diagonals)
    best = Alignment(0, 0, 0)
    for cluster in np.split(
        places, np.flatnonzero(np.diff(places) > 3 * len(query)) + 1
    ):
        first = max(0, int(cluster[0]) - len(query))
        score, start, end = smith_waterman(
            query, target[first : cluster[-1] + 2 * len(query)]
        )
        if score > best.score:
            best = Alignment(score, first + start, first + end)
    return best
