"""Tests that byte and phrase deduplication is exact for any partitioning into blocks and shards."""

import numpy as np
import pytest

from rosterforge.llm import segments
from rosterforge.llm.arrays import GOLDEN_RATIO_64
from rosterforge.llm.suffix_sort import Suffixes


@pytest.fixture(autouse=True)
def shards_collapse_while_they_stream(monkeypatch, set_conf):
    monkeypatch.setattr(segments, "PORTION_BYTES", 1)
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})


@pytest.mark.parametrize(
    "base", [GOLDEN_RATIO_64, 1], ids=["sound hash", "hash that collides on anagrams"]
)
def test_suffix_ranks_match_sort_order(base):
    rng = np.random.default_rng(0)
    data = rng.integers(3, size=700).astype(np.uint8)
    starts = np.arange(700)
    lengths = np.minimum(rng.integers(1, 30, size=700), 700 - starts)
    buckets = rng.integers(3, size=700).astype(np.uint64)
    keys = [(buckets[i], data[i : i + lengths[i]].tobytes()) for i in starts]
    rank_by_key = {key: rank for rank, key in enumerate(sorted(set(keys)))}
    assert Suffixes(data, starts, lengths, base).ranks(buckets).tolist() == [
        rank_by_key[key] for key in keys
    ]
