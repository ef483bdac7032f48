"""Consecutive row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.groups import shuffle_partitions, split_hot_groups


def add_group_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number the rows of each group, sorted ascending by `order_by`. Keys must not be null.

    Adds the following columns (Spark prunes any that are unused):

    - `row_no`: the 1-based row number;
    - `section_no`: the 1-based dense rank of the first `order_by` column;
    - `group_rows`: the group's row count;
    - `group_first`: the `order_by` values of the group's first row.

    Regular groups use a single window. Hot groups are range-partitioned into evenly sized slices, which
    are numbered independently and then offset.
    """
    regular_df, hot_df = split_hot_groups(materialize(df), F.xxhash64(*keys))
    result_df = _number_by_window(regular_df, keys, order_by)
    return (
        result_df
        if hot_df is None
        else result_df.unionByName(_number_by_slices(hot_df, keys, order_by))
    )


def _number_by_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "row_no": F.row_number().over(window).cast("long"),
        "section_no": F.dense_rank().over(window.orderBy(order_by[0])).cast("long"),
        "group_rows": F.count("*").over(unbounded_window),
        "group_first": F.first(F.struct(*order_by)).over(unbounded_window),
    }
    return df.withColumns(window_columns)


def _number_by_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    partitioned_df = df.repartitionByRange(shuffle_partitions(df), *keys, *order_by)
    # Checkpoint to pin each row's slice, since recomputation could produce different range boundaries.
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    numbered_df = _number_by_window(sliced_df, [*keys, "_slice"], order_by)
    return numbered_df.join(
        _slice_offsets(sliced_df, keys, order_by), [*keys, "_slice"]
    ).select(
        *df.columns,
        (F.col("row_no") + F.col("_rows_before")).alias("row_no"),
        (F.col("section_no") + F.col("_sections_before")).alias("section_no"),
        F.col("_group_rows").alias("group_rows"),
        F.col("_group_first").alias("group_first"),
    )


def _slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute row and section offsets per group and slice, plus each group's size and first sort key."""
    stats_df = sliced_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"),
        F.count_distinct(F.struct(order_by[0])).alias("_sections"),
        F.min(F.struct(*order_by)).alias("_first"),
        F.max(F.struct(order_by[0])).alias("_last_section"),
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Avoid double-counting a section that continues from the previous slice.
    is_continuation = (
        F.lag("_last_section")
        .over(window)
        .eqNullSafe(F.struct(F.col("_first")[order_by[0]]))
    )
    return stats_df.withColumn(
        "_new_sections", F.col("_sections") - is_continuation.cast("int")
    ).select(
        *keys,
        "_slice",
        (F.sum("_rows").over(window) - F.col("_rows")).alias("_rows_before"),
        (F.sum("_new_sections").over(window) - F.col("_sections")).alias(
            "_sections_before"
        ),
        F.sum("_rows").over(unbounded_window).alias("_group_rows"),
        F.first("_first").over(unbounded_window).alias("_group_first"),
    )
