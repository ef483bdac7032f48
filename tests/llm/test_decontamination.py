"""Tests for exact matching of benchmark passages and their removal at span or document level."""

import numpy as np
import pyarrow as pa
import pytest

from rosterforge.llm import decontamination
from rosterforge.llm.words import Words


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        Words, "window_hashes", lambda words, _: np.zeros(len(words), np.uint64)
    )
    items = pa.record_batch({"item_id": ["1", "2"], "text": ["a b", "c d"]})
    hits = decontamination._BenchmarkWindowIndex(items, window=2).find_in(
        pa.array(["x y a", "b c d"])
    )
    assert hits.field("item_ids").to_pylist() == [[], ["2"]]
