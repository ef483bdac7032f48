"""Utilities for detecting skewed groups and for ranking or counting groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.scale.joins import skewed_join

# Spark config key for the minimum row count of a hot group. Smaller groups are never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.rosterforge.minHotGroupRows"
DEFAULT_MIN_HOT_ROWS = 5_000
# Spark config key for the target rows per task in `repartition_by_row_count`.
TASK_ROWS_SETTING = "spark.rosterforge.rowsPerTask"
DEFAULT_TASK_ROWS = 200_000

# A group is hot once it reaches 1/N of the average shuffle partition size.
_HOT_GROUPS_PER_PARTITION = 4
# Expected number of sampled rows for the smallest hot group. Determines the sampling fraction.
_SAMPLES_PER_HOT_GROUP = 100


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for compute-heavy work, where Spark's size-based partitioning gives too few tasks."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(shuffle_partitions(df), cores), *keys)


def repartition_by_row_count(df: DataFrame, *keys: str) -> DataFrame:
    """Count the rows and repartition by `keys`, so larger inputs get more tasks instead of larger ones."""
    spark = df.sparkSession
    num_tasks = math.ceil(
        df.count() / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)


def salt(df: DataFrame, *columns: Column | str) -> Column:
    """Return a salt column that hashes `columns` into several buckets per shuffle partition.

    The salt is deterministic rather than random, so a retried task sends each row to the same partition.
    """
    return F.pmod(
        F.xxhash64(*columns), F.lit(shuffle_partitions(df) * _HOT_GROUPS_PER_PARTITION)
    )


def split_hot_groups(
    df: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups and hot groups that would overload a task (None if there are none).

    Each row is in exactly one output. Group sizes are estimated from a sample, so the split may determine
    how a group is processed but must never affect the result. At most four groups per shuffle partition
    can be hot, which bounds the data collected to the driver.
    """
    min_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    max_hot_groups = shuffle_partitions(df) * _HOT_GROUPS_PER_PARTITION
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / min_rows)
    sample_df = df.sample(fraction, seed=0).select(key_hash.alias("key"))
    sizes = dict(
        sample_df.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .take(max_hot_groups + 1)
    )
    threshold = max(sizes.pop(None, 0) / max_hot_groups, min_rows * fraction)
    hot_keys = [key for key, size in sizes.items() if size >= threshold]
    if not hot_keys:
        return df, None
    is_hot = key_hash.isin(hot_keys)
    return df.filter(~is_hot), df.filter(is_hot)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `n` rows of each group, with their row number in the `rank` column.

    Spark optimizes a row number filter into a window group limit on both sides of the shuffle, so each task
    shuffles at most `n` rows per group. This only applies up to a threshold, above which groups are salted.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = _limit_groups(df, [*keys, salt(df, *df.columns)], order_by, n, rank)
    return _limit_groups(df, keys, order_by, n, rank)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Null keys are treated as equal."""
    return top_per_group(df, keys, order_by, 1, rank="_rank").drop("_rank")


def with_group_size(df: DataFrame, **keys_by_column: Sequence[str]) -> DataFrame:
    """Add a group size column for each `name=keys` argument. Only duplicate keys are joined back."""
    result_df = df
    for name, keys in keys_by_column.items():
        duplicate_counts_df = (
            df.groupBy(*keys).agg(F.count("*").alias(name)).filter(F.col(name) > 1)
        )
        result_df = skewed_join(result_df, duplicate_counts_df, keys)
    return result_df.select(
        *df.columns,
        *(F.coalesce(name, F.lit(1)).alias(name) for name in keys_by_column),
    )


def _limit_groups(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= n)
