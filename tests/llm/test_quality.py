"""Tests for the quality filter cascade: rule ordering, short-circuiting and retention of clean documents."""

import re

import pytest
from pyspark.sql import functions as F

from rosterforge.llm import quality, queries
from rosterforge.llm.quality import Rule, CascadeStep


def make_cascade(*rules: Rule) -> list[CascadeStep]:
    return [CascadeStep(rule, nanoseconds=1, selectivity=0) for rule in rules]


def test_quality_verdicts_match_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir).filter("n_words >= 50")
    labelled_df = verdicts_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.02
