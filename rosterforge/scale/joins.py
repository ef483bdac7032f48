"""Skew-tolerant joins that check row counts before broadcasting."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.scale.checkpoints import materialize

MAX_BROADCAST_ROWS = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result acts as a full outer join that partially aggregates each side before a single shuffle.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def skewed_join(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a summary with few rows per key, allowing Spark to split skewed partitions.

    AQE only splits a skewed join when both sides come directly from a shuffle, which is not the case for
    an aggregate over the join keys. Adding a hash of the keys as an extra join key forces that shuffle.
    """
    key_hash = F.xxhash64(*keys)
    left_df = df.withColumn("_key_hash", key_hash)
    right_df = summary_df.withColumn("_key_hash", key_hash)
    return left_df.join(right_df, ["_key_hash", *keys], how).drop("_key_hash")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join `df` to a narrow lookup table, which is counted first and broadcast only if small enough."""
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= broadcast_rows:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return skewed_join(df, lookup_df, keys, how)
