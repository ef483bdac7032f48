"""Read text files of any size in parallel splits, producing the same blocks as the small-file reader.

Spark can split a file at any line boundary, but a line may continue a quoted field, and a record's number
depends on all preceding records. Both are resolved without a sequential read: each split is summarized for
both possible entry states, and a cumulative window over the splits selects the actual one.

The quote state is 0 outside quotes and 1 inside. Columns that depend on it come in pairs: `exit_0` and `exit_1`
hold the state after a line or split, and `starts_0` and `starts_1` the number of records that start in it.
After a file's last unescaped quote, no field can be closed, so each line is a record in either state;
`final_starts_0` and `final_starts_1` count records under that rule.
"""

from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterforge import paths
from rosterforge.config import DELIMITED_FORMATS, FeedConfig
from rosterforge.functions.text import is_blank
from rosterforge.operators.bronze import conform_schema
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.groups import repartition_for_compute
from rosterforge.scale.joins import lookup_join, union_by_name
from rosterforge.schemas import BLOCK, FILE, VENDOR
from rosterforge.sources.blocks import (
    BLOCK_RECORDS,
    BYTE_ORDER_MARK,
    INVALID_UTF8,
    workbook_blocks,
)
from rosterforge.sources.dialects import has_unclosed_quote, field_names, split_records

_QUOTE_STATES = (0, 1)
_BATCH_BYTES = 4 * 2**20


def read_large_files(
    files: DataFrame, config: FeedConfig, block_size: int = BLOCK_RECORDS
) -> DataFrame:
    """Read fingerprinted files into blocks from their `uri`."""
    is_workbook = F.col(VENDOR).isin(config.vendors("xlsx"))
    lines = _read_lines(files.filter(~is_workbook & (F.col("size_bytes") > 0)))
    blocks = materialize(
        _group_into_blocks(_number_records(lines, config), config, block_size)
    )

    is_first_block = F.col("first_row") <= _first_record_no(config)
    header = field_names(F.get("records", 0), config).alias("header")
    headers = blocks.filter(is_first_block).select(FILE, "error", header)
    file_metadata = files.filter(~is_workbook).join(headers, FILE, "left")
    data_blocks = blocks.filter(F.col("first_row") >= 1).select(
        FILE, "first_row", "records"
    )
    workbooks = workbook_blocks(
        repartition_for_compute(files.filter(is_workbook), FILE), config, block_size
    )
    dfs = (
        lookup_join(data_blocks, file_metadata, [FILE], "inner"),
        file_metadata,
        workbooks,
    )
    return union_by_name(conform_schema(df, BLOCK) for df in dfs)


def _read_lines(files: DataFrame) -> DataFrame:
    """Read and number the lines within each `split`. A line belongs to the split in which it starts."""
    split_bytes = (
        files.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            lines_read = 0
            for lines in _read_lines_in_range(
                row["uri"], row["split"], row["split"] + split_bytes
            ):
                keys = {
                    name: pa.repeat(row[name], len(lines))
                    for name in (VENDOR, FILE, "split")
                }
                yield pa.record_batch(
                    keys
                    | {
                        "line_no": range(lines_read, lines_read + len(lines)),
                        "line": lines,
                    }
                )
                lines_read += len(lines)

    offsets = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
    splits = repartition_for_compute(
        files.select(VENDOR, FILE, "uri", F.explode(offsets).alias("split")),
        FILE,
        "split",
    )
    lines = splits.mapInArrow(
        read_splits,
        f"{VENDOR} string, {FILE} string, split long, line_no long, line binary",
    )
    return lines.withColumn("line", F.col("line").cast("string"))


def _read_lines_in_range(uri: str, start: int, end: int) -> Iterator[list[bytes]]:
    with BufferedReader(paths.open_in_task(uri), 2**16) as file:
        if start:
            file.seek(start - 1)
            file.readline()
        while (position := file.tell()) < end and (
            chunk := file.read(min(end - position, _BATCH_BYTES))
        ):
            chunk += b"" if chunk.endswith(b"\n") else file.readline()
            # Append a full CRLF so a trailing CR at EOF is not mistaken for part of the line terminator.
            chunk += b"" if chunk.endswith(b"\n") else b"\r\n"
            yield chunk.removeprefix(b"" if position else BYTE_ORDER_MARK).removesuffix(
                b"\n"
            ).split(b"\n")


def _first_record_no(config: FeedConfig) -> Column:
    """Return 0 for feeds with a header line and 1 otherwise, so data records always start at 1."""
    return F.when(F.col(VENDOR).isin(config.vendors_with_header_line()), 0).otherwise(1)


def _number_records(lines: DataFrame, config: FeedConfig) -> DataFrame:
    """Annotate each line with its `record_no` and the file-level `error`."""
    line = F.col("line")
    opens_quote = has_unclosed_quote(line, config)
    quote_stays_open = ~line.contains('"') | has_unclosed_quote(
        F.concat(F.lit('"'), line), config
    )
    split_window = Window.partitionBy(FILE, "split").orderBy("line_no")
    has_unescaped_quote = F.replace(line, F.lit('""')).contains('"')
    last_quote_line = F.max(
        F.when(has_unescaped_quote, F.col("line_no")).otherwise(-1)
    ).over(_unbounded_window(split_window))
    is_non_empty = F.when(
        F.col(VENDOR).isin(config.vendors(*DELIMITED_FORMATS)), ~line.isin("", "\r")
    )
    lines = lines.withColumns(
        {
            "exit_0": opens_quote.cast("int"),
            "exit_1": quote_stays_open.cast("int"),
            "may_close": F.col("line_no") <= last_quote_line,
            "is_filled": is_non_empty.otherwise(~is_blank("line")),
        }
    )

    is_valid = F.bool_and(F.is_valid_utf8(line))
    aggregations = [
        is_valid.alias("is_valid"),
        F.bool_or("may_close").alias("may_close"),
    ]
    for entry_state in _QUOTE_STATES:
        state = F.col(f"state_{entry_state}")
        lines = lines.withColumn(
            f"state_{entry_state}", _entry_quote_state(split_window, entry_state)
        )
        aggregations += [
            F.max_by(_column_for_state("exit", state), "line_no").alias(
                f"exit_{entry_state}"
            ),
            F.count_if(_starts_record(state, F.lit(True))).alias(
                f"starts_{entry_state}"
            ),
            F.count_if(_starts_record(state, F.col("may_close"))).alias(
                f"final_starts_{entry_state}"
            ),
        ]
    splits = _resolve_split_offsets(lines.groupBy(FILE, "split").agg(*aggregations))

    is_record_start = _starts_record(
        _column_for_state("state", F.col("entry")),
        F.col("may_close") | F.col("closes_later"),
    )
    running_count = F.col("records_before") + F.count_if(is_record_start).over(
        split_window
    )
    record_no = (running_count - 1 + _first_record_no(config)).alias("record_no")
    joined = lines.join(splits, [FILE, "split"])
    return joined.select(VENDOR, FILE, "split", "line_no", "line", "error", record_no)


def _starts_record(state: Column, may_close: Column) -> Column:
    return F.col("is_filled") & ((state == 0) | ~may_close)


def _resolve_split_offsets(splits: DataFrame) -> DataFrame:
    """Resolve each split's actual starting quote state (`entry`) and the number of preceding records."""
    file_window = Window.partitionBy(FILE).orderBy("split")
    last_quote_split = F.max(
        F.when(F.col("may_close"), F.col("split")).otherwise(-1)
    ).over(_unbounded_window(file_window))
    entry_state = F.col("entry")
    closes_later = F.col("closes_later")
    record_count = F.when(
        closes_later, _column_for_state("starts", entry_state)
    ).otherwise(_column_for_state("final_starts", entry_state))
    state_columns = {
        "entry": _entry_quote_state(file_window, 0),
        "closes_later": F.col("split") < last_quote_split,
    }
    return splits.withColumns(state_columns).select(
        FILE,
        "split",
        entry_state,
        closes_later,
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
        F.when(
            ~F.bool_and("is_valid").over(_unbounded_window(file_window)), INVALID_UTF8
        ).alias("error"),
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _entry_quote_state(window: WindowSpec, initial_state: int) -> Column:
    """Return the quote state at the start of each line or split, given that the first starts in `initial_state`.

    A row whose two exit states are equal resets the state regardless of earlier rows; any other row preserves
    or toggles it. The result is the state at the last reset, with all subsequent toggles applied.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    toggles = F.coalesce(
        F.sum((F.col("exit_0") > F.col("exit_1")).cast("long")).over(preceding),
        F.lit(0),
    )
    reset_state = F.when(F.col("exit_0") == F.col("exit_1"), F.col("exit_0") - toggles)
    return F.pmod(
        F.coalesce(
            F.last(reset_state, ignorenulls=True).over(preceding), F.lit(initial_state)
        )
        + toggles,
        F.lit(2),
    )


def _column_for_state(prefix: str, state: Column) -> Column:
    return F.when(state == 0, F.col(f"{prefix}_0")).otherwise(F.col(f"{prefix}_1"))


def _group_into_blocks(
    numbered_lines: DataFrame, config: FeedConfig, block_size: int
) -> DataFrame:
    """Group lines into blocks. A header or file-level error gets its own block before row 1."""
    record_no = F.when(
        F.isnull("error"), F.greatest("record_no", _first_record_no(config))
    ).otherwise(0)
    first_row = (record_no - F.pmod(record_no - 1, F.lit(block_size))).alias(
        "first_row"
    )
    sortable_line = F.when(F.isnull("error"), F.struct("split", "line_no", "line"))
    text = F.concat(
        F.array_join(F.sort_array(F.collect_list(sortable_line))["line"], "\n"),
        F.lit("\n"),
    )
    blocks = numbered_lines.groupBy(VENDOR, FILE, "error", first_row).agg(
        text.alias("text")
    )
    return blocks.withColumn("records", split_records(F.col("text"), config)).drop(
        "text"
    )
