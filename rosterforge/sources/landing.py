"""Read a delivery from an input folder.

Spark's file source skips empty files and names starting with `_` or `.`, decompresses files based on their
extension, and lists them all on one node. Tasks therefore list and read the folder through Arrow, so every
file is included regardless of name or size.
"""

import hashlib
import posixpath
import re
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType

from rosterforge import paths
from rosterforge.config import FeedConfig, FeedSpec
from rosterforge.errors import ConfigError
from rosterforge.functions.expressions import nested_literal
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.groups import repartition_for_compute
from rosterforge.schemas import (
    FILE,
    FILE_BY_URI,
    TIMESTAMP,
    LANDED_FILES,
    LONG,
    TEXT,
    VENDOR,
    table,
)
from rosterforge.sources.delivery import Delivery

# Larger files are not loaded as a single column value. This affects how they are read, never the result.
MAX_WHOLE_FILE_BYTES = 32 * 2**20
UNKNOWN_VENDOR = "unknown"

_LISTING_SCHEMA = table(
    source_file=TEXT,
    uri=TEXT,
    modified_at=TIMESTAMP,
    size_bytes=LONG,
    is_folder=BooleanType(),
)
_ENTRIES_PER_BATCH = 10_000


def require_folder(spark: SparkSession, input_dir: str) -> None:
    """Raise if the input folder does not exist, so a mistyped path is not treated as an empty delivery."""
    if not paths.exists(spark, input_dir):
        raise ConfigError(f"The input folder {input_dir} does not exist")


def read_delivery(
    spark: SparkSession,
    input_dir: str,
    config: FeedConfig,
    expected: DataFrame | None = None,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> Delivery:
    """Read a folder recursively as a delivery, identifying each file by its relative path.

    `expected` lists the files to load and their vendors. If omitted, files are matched to feeds by
    `source_file` pattern or vendor name prefix, and a feed with no match is treated as missing a file.
    """
    files = list_files(spark, input_dir, config)
    if expected is not None:
        files = files.drop(VENDOR).join(expected.select(FILE, VENDOR).distinct(), FILE)
    files = materialize(files)
    expected = _infer_expected_files(files, config) if expected is None else expected
    return build_delivery(files, expected, input_dir, whole_file_bytes)


def list_files(spark: SparkSession, input_dir: str, config: FeedConfig) -> DataFrame:
    """List each file's name, vendor, `uri`, mtime and size. Immediate subfolders are listed in parallel."""
    root = paths.to_uri(spark, input_dir).rstrip("/")
    schema = to_arrow_schema(_LISTING_SCHEMA)

    def list_entries(folder: str, recursive: bool) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = paths.resolve_arrow_path(root)
        selector = FileSelector(
            posixpath.join(base_path, folder), allow_not_found=True, recursive=recursive
        )
        entries = (
            info
            for info in filesystem.get_file_info(selector)
            if info.type != FileType.NotFound
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            names = [posixpath.relpath(info.path, base_path) for info in chunk]
            metadata = (
                (info.mtime, info.size, info.type == FileType.Directory)
                for info in chunk
            )
            columns = [
                names,
                [f"{root}/{quote(name)}" for name in names],
                *zip(*metadata, strict=True),
            ]
            yield pa.record_batch(columns, schema=schema)

    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            for folder in batch[FILE].filter(batch["is_folder"]).to_pylist():
                yield from list_entries(folder, recursive=True)

    top_level = spark.range(1, numPartitions=1).mapInArrow(
        lambda _: list_entries("", recursive=False), _LISTING_SCHEMA
    )
    files = (
        repartition_for_compute(top_level, FILE)
        .mapInArrow(expand_folders, _LISTING_SCHEMA)
        .where(F.isnotnull("size_bytes"))
    )
    return files.drop("is_folder").withColumn(VENDOR, _infer_vendor_from_path(config))


def build_delivery(
    files: DataFrame,
    expected: DataFrame,
    input_dir: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> Delivery:
    """Build a delivery from a subset of the rows returned by `list_files`."""
    is_small = F.col("size_bytes") <= whole_file_bytes
    landed = repartition_for_compute(files.where(is_small), FILE).mapInArrow(
        _read_file_contents, LANDED_FILES
    )
    large_files, by_uri = files.where(~is_small), None
    if not large_files.isEmpty():
        by_uri = materialize(
            repartition_for_compute(large_files, FILE).mapInArrow(
                _hash_files, FILE_BY_URI
            )
        )
    return Delivery(landed, expected, posixpath.basename(input_dir.rstrip("/")), by_uri)


def _file_pattern(feed: FeedSpec) -> str:
    return feed.source_file or f"{feed.source_vendor}*"


def _infer_vendor_from_path(config: FeedConfig) -> Column:
    """Return the vendor with the longest pattern matching the end of the file path."""
    matches = []
    for feed in sorted(config.feeds, key=lambda feed: -len(_file_pattern(feed))):
        pattern = (
            re.escape(_file_pattern(feed))
            .replace(r"\*", "[^/]*")
            .replace(r"\?", "[^/]")
        )
        matches.append(
            F.when(F.col(FILE).rlike(rf"(?:\A|/){pattern}\z"), feed.source_vendor)
        )
    return F.coalesce(*matches, F.lit(UNKNOWN_VENDOR))


def _infer_expected_files(files: DataFrame, config: FeedConfig) -> DataFrame:
    """Return the landed files, plus the file pattern of each feed that has no files."""
    patterns = {feed.source_vendor: _file_pattern(feed) for feed in config.feeds}
    feed_file = F.explode(nested_literal(patterns, "map<string,string>")).alias(
        VENDOR, FILE
    )
    feeds = files.sparkSession.range(1).select(feed_file)
    missing_feeds = feeds.join(files.select(VENDOR).distinct(), VENDOR, "left_anti")
    return materialize(files.select(VENDOR, FILE).unionByName(missing_feeds))


def _read_file_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        with paths.open_in_task(file["uri"]) as stream:
            row = file | {"content": stream.read()}
        yield pa.RecordBatch.from_pylist([row], to_arrow_schema(LANDED_FILES))


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each file's SHA-256 by streaming it in constant memory. The hash is inherently sequential."""
    for file in (file for batch in batches for file in batch.to_pylist()):
        with paths.open_in_task(file["uri"]) as stream:
            file["sha256"] = hashlib.file_digest(stream, "sha256").hexdigest()
        yield pa.RecordBatch.from_pylist([file], to_arrow_schema(FILE_BY_URI))
