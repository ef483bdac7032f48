"""File readers and writers configured so that all values round-trip unchanged."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rosterforge import paths

# By default, a stream skips late-arriving files modified more than a week before the newest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
_BYTES_PER_BATCH = 256 * 2**30
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_PER_TASK = 32

_CSV = {"header": "true", "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    # Hashes and IDs make up much of every layer, and Spark's default codec compresses them poorly.
    "parquet": {"compression": "zstd"},
    "csv": {
        **_CSV,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}
# CSV encodes null as an empty field and an empty string as "". Spark only distinguishes them on read if
# `nullValue` is something else, so use a sentinel that never occurs in valid text.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV, "multiLine": "true", "nullValue": chr(0xFFFF)},
    "json": {},
}


def writer(df: DataFrame, file_format: str = "parquet") -> DataFrameWriter:
    """Return a writer configured for `parquet`, `csv` or `json`."""
    return df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers, so tasks that write few partitions skip the sort.

    A full input split of compressed files may not fit in memory, so sorting it would spill to disk.
    """
    previous_value = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES_PER_TASK)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_value)


def reader(
    spark: SparkSession, schema: StructType, file_format: str = "parquet"
) -> DataFrameReader:
    """Return a reader for files written by `writer`, without schema inference."""
    return (
        spark.read.format(file_format)
        .options(**_READ_OPTIONS[file_format])
        .schema(schema)
    )


def stream_reader(
    spark: SparkSession, schema: StructType, file_format: str = "parquet"
) -> DataStreamReader:
    """Return the streaming equivalent of `reader`. Backlogs are processed in size-limited micro-batches."""
    options = {**_READ_OPTIONS[file_format], "maxBytesPerTrigger": _BYTES_PER_BATCH}
    return (
        spark.readStream.format(file_format)
        .options(**options, **UNLIMITED_FILE_AGE_OPTIONS)
        .schema(schema)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so operations on it are pruned."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def save_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write `df` to a path that does not exist yet and read it back."""
    writer(df, file_format).save(path)
    return reader(df.sparkSession, df.schema, file_format).load(paths.literal(path))
