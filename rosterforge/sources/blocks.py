"""Split files, given as rows with binary content, into numbered blocks of records.

The task that reads a file only fingerprints it and finds its record boundaries. The blocks are then
repartitioned so that a large file is parsed, mapped and hashed in parallel across the cluster.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import nullcontext
from functools import partial
from itertools import batched, chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rosterforge import paths
from rosterforge.config import FeedConfig
from rosterforge.scale.groups import repartition_for_compute
from rosterforge.schemas import BLOCK, FILE, FINGERPRINT, VENDOR
from rosterforge.sources.dialects import field_names, join_fields, split_records
from rosterforge.sources.workbook import Cells, read_sheet

BLOCK_RECORDS = 500
INVALID_UTF8 = "the text is not valid UTF-8"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_HELD_SHEET_ROWS = 100_000


def add_fingerprint(files: DataFrame) -> DataFrame:
    """Add each file's size and the SHA-256 of its bytes."""
    size = F.length("content").cast("long")
    return files.withColumns({"size_bytes": size, "sha256": F.sha2("content", 256)})


def read_blocks(
    files: DataFrame, config: FeedConfig, block_size: int = BLOCK_RECORDS
) -> DataFrame:
    """Read files in any mix of formats into blocks (`schemas.BLOCK`). A corrupt file never fails the job."""
    files = add_fingerprint(files).select(*FINGERPRINT.names, "content")
    is_workbook = F.col(VENDOR).isin(config.vendors("xlsx"))
    blocks = _text_blocks(files.where(~is_workbook), config, block_size)
    if not config.vendors("xlsx"):
        return blocks
    workbooks = repartition_for_compute(files.where(is_workbook), FILE)
    return workbook_blocks(workbooks, config, block_size).unionByName(blocks)


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Distribute blocks evenly across partitions, regardless of source file."""
    return repartition_for_compute(blocks, FILE, "first_row")


def workbook_blocks(
    files: DataFrame, config: FeedConfig, block_size: int = BLOCK_RECORDS
) -> DataFrame:
    """Read fingerprinted workbooks into blocks, from either `content` or `uri`.

    Sheet rows are serialized as comma-separated records so Spark can parse them like other delimited input.
    """
    sheet_names = {feed.source_vendor: feed.sheet_name for feed in config.feeds}
    schema = to_arrow_schema(BLOCK)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            with (
                paths.open_in_task(file["uri"])
                if "uri" in file
                else nullcontext(file["content"])
            ) as source:
                metadata, records = _read_validated_sheet(
                    partial(read_sheet, source, sheet_names[file[VENDOR]])
                )
                blocks = batched(records, block_size)
                for index, chunk in enumerate(chain([next(blocks, ())], blocks)):
                    block = {"first_row": index * block_size + 1, "records": chunk}
                    yield pa.RecordBatch.from_pylist([file | metadata | block], schema)

    return files.mapInArrow(decode, BLOCK)


def _text_blocks(files: DataFrame, config: FeedConfig, block_size: int) -> DataFrame:
    has_header = F.col(VENDOR).isin(config.vendors_with_header_line())
    has_bom = F.substring("content", 1, 3) == F.lit(BYTE_ORDER_MARK)
    text = (
        F.when(has_bom, F.substr("content", F.lit(4)))
        .otherwise(F.col("content"))
        .cast("string")
    )
    parsed = files.withColumn("error", F.when(~F.is_valid_utf8(text), INVALID_UTF8))
    parsed = parsed.withColumn(
        "all", F.when(F.isnull("error"), split_records(text, config))
    )

    header_rows = has_header.cast("int")
    first_rows = F.sequence(
        F.lit(1), F.greatest(F.size("all") - header_rows, F.lit(1)), F.lit(block_size)
    )
    blocks = F.transform(
        first_rows,
        lambda row: F.struct(
            row.cast("long").alias("first_row"),
            F.slice("all", row + header_rows, block_size).alias("records"),
        ),
    )
    with_header = parsed.withColumn("header", field_names(F.get("all", 0), config))
    return with_header.select(*FINGERPRINT.names, "error", "header", F.inline(blocks))


def _read_validated_sheet(
    read_rows: Callable[[], Iterator[Cells]],
) -> tuple[dict, Iterable[str]]:
    """Return a sheet's `header` and records, or its `error` and no records.

    Corruption anywhere invalidates the whole file, so the sheet is read in full first. A sheet that is too
    large to buffer is then read a second time.
    """
    try:
        rows = read_rows()
        header = next(rows, [])
        buffered = [*map(join_fields, islice(rows, _HELD_SHEET_ROWS))]
        remaining_count = sum(1 for _ in rows)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives raise too many exception types to list, and must not block the other files.
        return {"error": f"the bytes are no complete workbook ({error!r})"}, []
    remaining_rows = (
        islice(read_rows(), len(buffered) + 1, None) if remaining_count else ()
    )
    return {"header": header}, chain(buffered, map(join_fields, remaining_rows))
