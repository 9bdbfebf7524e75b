"""Maximal-scoring segments of a sequence and the statistical significance of their scores."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Segment(NamedTuple):
    """A segment spanning positive scores ``first`` to ``last``, where the cumulative sum rises from ``low`` to ``high``.

    ``lower`` is the index of the nearest preceding segment with a smaller ``low``, or -1 if there is none.
    """

    first: int
    last: int
    low: float
    high: float
    lower: int


def find_maximal_segments(
    cumsum_before: Sequence[float], cumsum_after: Sequence[float]
) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    ``cumsum_before`` and ``cumsum_after`` hold the sequence's cumulative sum before and after each positive score.
    """
    segments: list[Segment] = []
    for last, (low, high) in enumerate(zip(cumsum_before, cumsum_after)):
        first, lower = last, len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].low >= low:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].high >= high:
                break
            to_merge = segments[lower]
            del segments[lower:]
            first = to_merge.first
            low = to_merge.low
            lower = to_merge.lower
        segments.append(Segment(first, last, low, high, lower))
    return segments


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model: n words of background text average ``n * rate * exp(-(s - location) / scale)`` segments scoring >= s.

    The count is Poisson-distributed, so the maximum score follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    location: float
    scale: float

    @classmethod
    def fit(
        cls,
        n_words: int,
        n_segments: int,
        mean: float,
        variance: float,
        lone_score: float,
    ) -> ExtremeValueDistribution:
        """Fit the distribution to the segments observed in background text by the method of moments.

        There may be few or no segments, so one pseudo-observation is added. It has ``lone_score``, the score of
        a single typical word, and a scale of 1, the theoretical value for log-odds scores.
        """
        scale = math.sqrt((n_segments * variance + 1) / (n_segments + 1))
        location = (n_segments * mean + lone_score) / (n_segments + 1) - scale
        return cls((n_segments + 1) / (n_words + 1), max(0.0, location), scale)

    def log_expected(self, score: Column, n_words: Column) -> Column:
        """Return the log E-value: the log of the number of segments expected to reach ``score`` by chance in ``n_words``."""
        return F.log(n_words * self.rate) - (score - self.location) / self.scale
