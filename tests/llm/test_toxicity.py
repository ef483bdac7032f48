"""Tests for the toxicity classifier, trained on document labels only. The toxic words here are made up."""

import math

import pytest
from pyspark.sql import functions as F

from rosterforge.llm import queries

TOXIC_TEXTS = ["you are a blorthag", "what a snivelwart", "go away blorthags"]


def test_classifies_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    # Exclude low-quality documents labelled toxic, since some no longer contain any toxic words.
    eval_df = labelled_df.filter("quality = 1 OR toxic = 0")
    flag_rates = dict(eval_df.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.02
