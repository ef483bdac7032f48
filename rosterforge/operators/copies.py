"""Deduplication by lineage key (stored copies of one record) and by content (records with identical values)."""

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.expressions import total
from rosterforge.scale.groups import (
    first_per_group,
    shuffle_partitions,
    split_hot_groups,
)
from rosterforge.scale.numbering import add_group_row_numbers
from rosterforge.schemas import (
    CONTENT_COLUMNS,
    FILE,
    FILE_KEY,
    LINEAGE_KEY,
    POSITION_COLUMNS,
    RECORD_KEY,
    ROW,
    RUN,
    VENDOR,
)

# Each vendor's rows in a run are spread over this fraction of the shuffle partitions, in fixed-size row ranges.
_TASKS_PER_VENDOR = 1 / 8
_ROWS_PER_RANGE = 4_096


def distinct_records(bronze: DataFrame, *columns: str) -> DataFrame:
    """Return one row per lineage key, with the given columns. Duplicates are combined map-side, before the shuffle."""
    return bronze.select(*dict.fromkeys([*LINEAGE_KEY, *columns])).distinct()


def deduplicate_by_lineage(bronze: DataFrame) -> DataFrame:
    """Return one full row per lineage key. Unlike `distinct`, this still allows column pruning."""
    return first_per_group(bronze, RECORD_KEY, [ROW])


def deduplicate_for_write(bronze: DataFrame) -> DataFrame:
    """Like `deduplicate_by_lineage`, but the same shuffle also clusters rows by run and vendor for writing."""
    non_skewed, skewed = split_hot_groups(bronze, F.xxhash64(*LINEAGE_KEY))
    df = (
        non_skewed
        if skewed is None
        else non_skewed.unionByName(deduplicate_by_lineage(skewed))
    )
    num_buckets = math.ceil(shuffle_partitions(df) * _TASKS_PER_VENDOR)
    bucket = F.pmod(
        F.xxhash64(FILE, F.floor(F.col(ROW) / _ROWS_PER_RANGE)), F.lit(num_buckets)
    )
    repartitioned = df.withColumn("_part", bucket).repartition(RUN, VENDOR, "_part")
    return first_per_group(repartitioned, [*RECORD_KEY, "_part"], [ROW]).drop("_part")


def count_records(df: DataFrame, *keys: str) -> DataFrame:
    """Count `stored_rows` (including duplicates) and `records` (an exact distinct count), grouped by `keys`."""
    return (
        count_records_by_row_bucket(df, *keys)
        .groupBy(*keys)
        .agg(total("stored_rows"), total("records"))
    )


def count_records_by_row_bucket(df: DataFrame, *keys: str) -> DataFrame:
    """Return the `count_records` counts and the minimum row number for each 64-row bucket of a file.

    Row numbers are consecutive within a file, so tasks aggregate each bucket into one bitmask. Only the
    bitmasks are shuffled, whereas counting distinct lineage keys would shuffle every record.
    """
    row_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(ROW, F.lit(64)).cast("int")
    )
    return df.groupBy(*dict.fromkeys([*keys, *FILE_KEY]), F.shiftright(ROW, 6)).agg(
        F.count("*").alias("stored_rows"),
        F.bit_count(F.bit_or(row_bit)).alias("records"),
        F.min(ROW).alias(ROW),
    )


@cache
def content_digest() -> Column:
    """Return the SHA-256 digest of the content columns, to shuffle 32 bytes instead of all 18 values."""
    return sha256_digest(*CONTENT_COLUMNS)


def sha256_digest(*columns: str) -> Column:
    """Return the 32-byte SHA-256 digest of the given columns, cast to strings."""
    # These two bytes never occur in valid UTF-8, so no value can collide with the separator or null sentinel.
    separator = F.lit(b"\xff").cast("string")
    null_sentinel = F.lit(b"\xfe").cast("string")
    values = (F.coalesce(F.col(name).cast("string"), null_sentinel) for name in columns)
    return F.unhex(F.sha2(F.call_function("concat_ws", separator, *values), 256))


def dedupe_records(bronze: DataFrame) -> DataFrame:
    """Number the records with identical content within a run, and link each to the retained first occurrence."""
    records = distinct_records(
        bronze.withColumn("content", content_digest()), "content"
    )
    first_record = F.col("group_first")
    return add_group_row_numbers(records, ["content", RUN], POSITION_COLUMNS).select(
        *LINEAGE_KEY,
        F.col("row_no").alias("occurrence"),
        F.col("group_rows").alias("occurrences"),
        (F.col("row_no") > 1).alias("is_duplicate"),
        first_record[VENDOR].alias("kept_vendor"),
        first_record[FILE].alias("kept_file"),
        first_record[ROW].alias("kept_row"),
    )
