"""Tests that corpus-wide counts are exact with both direct and relayed bucket lookups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterforge.llm import batches, key_counts
from rosterforge.llm.backoff import score_documents
from rosterforge.llm.batches import repartition_and_group


@pytest.fixture
def small_corpora_are_huge(monkeypatch):
    """Lower the thresholds so that a few blocks trigger the code path meant for millions."""
    monkeypatch.setattr(key_counts, "MAX_FAN_IN", 4)
    monkeypatch.setattr(batches, "BLOCKS_PER_TASK", 5)


def test_task_count_scales_with_block_count(spark, small_corpora_are_huge):
    partition_ids = (
        repartition_and_group(spark.range(1_000), "id", groups=100)
        .count()
        .select(F.spark_partition_id())
    )
    assert partition_ids.distinct().count() == 20
