"""Packing in rounds against best fit one document at a time."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest

from contrail.llm.packing import best_fit


def one_by_one(lengths: list[int], capacity: int) -> int:
    """Sequences that best fit opens when it takes the longest document first."""
    gaps, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        if at == len(gaps):
            opened, gap = opened + 1, capacity
        else:
            gap = gaps.pop(at)
        insort(gaps, gap - length)
    return opened


@pytest.mark.parametrize("draw", [
    lambda rng: rng.integers(1, 2049, 20_000), lambda rng: np.clip(rng.lognormal(5.5, 1, 20_000), 1, 2048).astype(int),
    lambda rng: rng.choice([700, 683, 1025, 5], 20_000)])
def test_rounds_need_hardly_more_sequences_than_one_by_one(draw):
    lengths = draw(np.random.default_rng(3)).tolist()
    ends, placed = Counter(), Counter()
    for length, first, last, sequence, _ in best_fit(Counter(lengths), 2048):
        placed[length] += last - first
        for i in range(last - first):
            ends[sequence + i] += length
    assert placed == Counter(lengths) and max(ends.values()) <= 2048
    assert len(ends) <= 1.01 * one_by_one(lengths, 2048)
