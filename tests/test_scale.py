"""Tests that the skew-handling utilities match standard Spark operations and keep partitions balanced."""

import re
from collections import Counter
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterforge.errors import ConfigError
from rosterforge.scale.checkpoints import (
    materialize,
    new_scratch_path,
    shared_folder,
    materialize_as_parquet,
)
from rosterforge.scale.components import connected_components
from rosterforge.scale.groups import (
    MIN_HOT_ROWS_SETTING,
    first_per_group,
    split_hot_groups,
    top_per_group,
    with_group_size,
)
from rosterforge.scale.joins import lookup_join
from rosterforge.scale.numbering import add_group_row_numbers
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_executed_plan,
    partition_sizes,
    values,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows in group 0. `place` has ties and nulls; `id` is unique."""
    group = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 401)
    rank = F.nullif(F.pmod(F.hash("id"), F.lit(7)), F.lit(0))
    return spark.range(4_000).select("id", group.alias("group"), rank.alias("place"))


def test_split_hot_groups_isolates_only_groups_above_threshold(skewed, set_conf):
    assert split_hot_groups(skewed, F.xxhash64("group")) == (skewed, None)
    set_conf({MIN_HOT_ROWS_SETTING: 500})
    regular_df, hot_df = split_hot_groups(skewed, F.xxhash64("group"))
    assert_same_rows(hot_df, skewed.filter("group = 0"))
    assert_same_rows(regular_df, skewed.filter("group != 0"))


def test_distributed_row_numbering_matches_window_functions(
    skewed, set_conf, small_groups_are_hot
):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    window = Window.partitionBy("group")
    expected_df = skewed.select(
        "*",
        F.row_number().over(window.orderBy("place", "id")).alias("row_no"),
        F.dense_rank().over(window.orderBy("place")).alias("section_no"),
        F.count("*").over(window).alias("group_rows"),
        F.first("id").over(window.orderBy("place", "id")).alias("group_first"),
    )
    numbered_df = add_group_row_numbers(skewed, ["group"], ["place", "id"])
    assert_same_rows(
        numbered_df.withColumn("group_first", F.col("group_first.id")), expected_df
    )
    assert max(partition_sizes(numbered_df.filter("row_no > 0"))) < 500


@pytest.mark.parametrize("count", [3, 1_500])
def test_top_per_group_matches_row_number_filter(skewed, count):
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("id")))
    expected_df = skewed.withColumn("rank", rank).filter(F.col("rank") <= count)
    assert_same_rows(
        top_per_group(skewed, ["group"], [F.desc("id")], count), expected_df
    )


def test_first_per_group_applies_partial_limit_before_shuffle(skewed):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(first_per_group(skewed, ["group"], ["id"])),
    )


def test_with_group_size_supports_aqe_skew_join(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    df = spark.range(50_000).withColumn(
        "group", F.greatest(F.col("id") - 48_000, F.lit(0))
    )
    result_df = with_group_size(df, size=["group"])
    assert "skew=true" in get_executed_plan(result_df)
    assert Counter(values(result_df, "size", by="id")) == {48_001: 48_001, 1: 1_999}


@pytest.mark.parametrize(("limit", "is_broadcast"), [(401, True), (400, False)])
def test_lookup_join_broadcasts_only_within_row_limit(
    skewed, set_conf, limit, is_broadcast
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    lookup_df = skewed.groupBy("group").count()
    joined_df = lookup_join(skewed, lookup_df, ["group"], broadcast_rows=limit)
    assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df, skewed.join(lookup_df, "group"))


@pytest.mark.parametrize("edges_per_task", [1, 10_000])
def test_connected_components_handles_chains_and_stars_across_partitions(
    spark, set_conf, edges_per_task
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = Random(1)
    node_ids = [f"n{number}" for number in rng.sample(range(10**6), 2_000)]
    chain = node_ids[:1_200]
    star = node_ids[1_200:1_700]
    tree = node_ids[1_700:1_999]
    self_loop = node_ids[1_999:]
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(star[0], leaf) for leaf in star[1:]] * 2
    edges += [(node, rng.choice(tree[:i])) for i, node in enumerate(tree) if i]
    edges += [(self_loop[0], self_loop[0])]
    expected = [
        {"node": node, "root": min(component), "nodes": len(component)}
        for component in (chain, star, tree, self_loop)
        for node in component
    ]
    edges = spark.createDataFrame(edges, "a string, b string")
    assert_same_rows(connected_components(edges, edges_per_task), expected)


def test_connected_components_sends_only_integer_ids_to_python_workers(
    spark, monkeypatch
):
    node_ids = [letter * 1_000 for letter in "abcde"]
    edges_df = spark.createDataFrame(
        [node_ids[1::-1], node_ids[1:3], node_ids[3:]], "a string, b string"
    )
    input_types = set()
    original_map_in_arrow = type(edges_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        input_types.update(data_type for _, data_type in df.dtypes)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(edges_df), "mapInArrow", spy_map_in_arrow)
    expected = [
        (node, component[0], len(component))
        for component in (node_ids[:3], node_ids[3:])
        for node in component
    ]
    assert sorted(connected_components(edges_df).collect()) == expected
    assert input_types == {"bigint"}


def test_materialize_as_parquet_uses_checkpoint_dir_and_preserves_conf(spark):
    original_conf = spark.conf.getAll
    materialized_df = materialize_as_parquet(
        spark.range(9).repartition("id"), "numbers"
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert (
        materialized_df.count() == 9
        and original_conf.items() <= spark.conf.getAll.items()
    )


def test_materialize_uses_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = list_data_files(checkpoint_dir)
    materialized_df = materialize(spark.range(3))
    assert list_data_files(checkpoint_dir) - files_before
    assert (
        materialized_df.count() == 3
        and Path(new_scratch_path(spark, "table")).parent == checkpoint_dir
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(
    spark, skewed, small_groups_are_hot
):
    numbered_df = add_group_row_numbers(skewed, ["group"], ["place", "id"]).drop(
        "group_first"
    )
    rows_before = sorted(numbered_df.collect())
    # Simulate losing the host that runs all executors by unregistering its shuffle output.
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    assert sorted(numbered_df.collect()) == rows_before


def test_cluster_without_checkpoint_dir_raises_config_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
