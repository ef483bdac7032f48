"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

from math import comb

import numpy as np
import pyarrow as pa
import pytest
from rosterforge.llm.signatures import MinHash


@pytest.mark.parametrize(("shingles", "links"), [(17, 1), (16, 0)])
def test_similarity_threshold_is_inclusive(shingles, links):
    texts = [" ".join(map(str, range(size + 4))) for size in (20, shingles)]
    assert len(MinHash(0.85).link(pa.array(texts), np.arange(2), np.arange(2))) == links


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_min_matches_is_highest_value_within_miss_rate(similarity):
    minhash = MinHash(similarity)
    size = minhash.coordinates
    min_matches = minhash.min_matches
    probs = [
        comb(size, k) * similarity**k * (1 - similarity) ** (size - k)
        for k in range(min_matches + 1)
    ]
    assert sum(probs[:-1]) <= minhash.miss_rate < sum(probs)


def test_rejects_similarity_too_low_for_signature():
    with pytest.raises(ValueError, match="similarity"):
        MinHash(similarity=0.05)
