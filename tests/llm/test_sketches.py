"""Sketches of random sets whose similarity is just high enough."""

import numpy as np
import pytest

from postwatch.llm import shingle_join


def left(grams, sim, order):
    """A set's sketches but for the most frequent ones it can spare, by some order that all sets share."""
    parts, spare = shingle_join.part_sketches(grams, sim)
    return {p for band in range(4) for p in sorted((int(p) for p in parts if p % 4 == band), key=lambda p: p * order % (1 << 61))[spare[band]:]}


@pytest.mark.parametrize("sim", [shingle_join.Similarity(3, 90, 100), shingle_join.Similarity(5, 80, 100)])
def test_similar_sets_share_a_sketch(sim):
    draw = np.random.default_rng(4)
    tried = 0
    for _ in range(4000):
        size = int(np.exp(draw.uniform(np.log(3), np.log(3000))))
        common = draw.integers(0, 1 << 63, size, dtype="u8")
        # So many more elements that the union is as large as it may be.
        extra = size * sim.den // sim.num - size
        mine = int(draw.integers(0, extra + 1))
        if not extra:
            continue
        new = draw.integers(0, 1 << 63, extra, dtype="u8")
        a, b = np.unique(np.append(common, new[:mine])), np.unique(np.append(common, new[mine:]))
        order = int(draw.integers(1, 1 << 60)) | 1
        assert left(a, sim, order) & left(b, sim, order), (len(a), len(b))
        tried += 1
    assert tried > 3000
