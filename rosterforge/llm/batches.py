"""Run vectorized Python on size-bounded batches of documents, within partitions or shuffled into blocks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterforge.llm import arrays
from rosterforge.scale.groups import shuffle_partitions
from rosterforge.scale.joins import lookup_join

Columns = Mapping[str, np.ndarray | pa.Array] | pa.RecordBatch

# Target batch size. Processing a batch takes tens of times its size in memory. Longer texts are not split.
PORTION_BYTES = 2 << 20
# About 256 MB of blocks, which a task can sort without spilling much.
BLOCKS_PER_TASK = 128
# Estimated per-row overhead, excluding the text.
_ROW_BYTES = 32


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid conflicts with other columns."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def conform_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Select, order and cast the columns to match `schema`."""
    return pa.record_batch(
        [columns[name] for name in schema.names], names=schema.names
    ).cast(schema)


def split_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Return consecutive (start, end) ranges that each total less than `limit`, excluding their last element."""
    starts = np.flatnonzero(
        np.diff(arrays.lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return list(pairwise([*starts.tolist(), len(sizes)]))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str | int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the given text or list column holds about `PORTION_BYTES` per batch."""
    for batch in batches:
        values = batch.column(column)
        if pa.types.is_list(values.type):
            sizes = pc.multiply(
                values.value_lengths().cast(pa.int64()),
                values.type.value_type.byte_width,
            )
        else:
            sizes = pc.binary_length(values)
        for start, end in split_by_size(sizes.fill_null(0).to_numpy(), PORTION_BYTES):
            yield batch[start:end]


def add_columns(
    rows: DataFrame, source: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each batch of `source` and add the resulting columns, replacing any with the same names."""
    added_schema = StructType.fromDDL(schema)
    added_arrow_schema = arrow_schema(schema)
    input_df = rows.select(F.coalesce(source), "*").drop(*added_schema.names)
    # Use positional names so that columns with arbitrary names survive the Arrow round trip.
    renamed_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, 0):
            computed = conform_batch(func(batch.column(0)), added_arrow_schema)
            names = batch.column_names[1:] + computed.column_names
            yield pa.record_batch(batch.columns[1:] + computed.columns, names=names)

    result_df = renamed_df.mapInArrow(
        append_columns, StructType(renamed_df.schema.fields[1:] + added_schema.fields)
    )
    return result_df.toDF(*input_df.columns[1:], *added_schema.names)


def repartition_and_group(rows: DataFrame, key: str, groups: int) -> GroupedData:
    """Group by `key`, repartitioning first if `groups` block-sized groups would overload the shuffle partitions."""
    num_tasks = -(-groups // BLOCKS_PER_TASK)
    return (
        rows.repartition(num_tasks, key)
        if num_tasks > shuffle_partitions(rows)
        else rows
    ).groupBy(key)


@dataclass(frozen=True)
class Blocks:
    """Rows hash-partitioned by their `identity` columns into `count` blocks of roughly equal size.

    A block's rows and their order are deterministic, even when it is recomputed after executor loss.
    One pass can therefore emit a block's deduplicated lookup keys and a later pass can match the results
    by position, without shuffling an id with each word.
    """

    rows: DataFrame
    identity: tuple[str, ...]
    count: int

    @classmethod
    def of(
        cls, rows: DataFrame, identity: tuple[str, ...], size: Column, block_bytes: int
    ) -> "Blocks":
        """Assign rows to blocks, deriving the block count from their total `size` and `block_bytes`."""
        total_bytes = rows.select(F.sum(size.cast("long") + _ROW_BYTES)).first()[0] or 0
        count = max(shuffle_partitions(rows), -(-total_bytes // block_bytes))
        return cls(
            rows.withColumn("block", F.pmod(F.xxhash64(*identity), F.lit(count))),
            identity,
            count,
        )

    @classmethod
    def of_documents(
        cls, documents: DataFrame, block_bytes: int = PORTION_BYTES
    ) -> "Blocks":
        """Build blocks from the `doc_id` and `text` columns."""
        return cls.of(
            select_id_and_text(documents),
            ("doc_id", "text"),
            F.octet_length("text"),
            block_bytes,
        )

    def with_copies_together(self, block_bytes: int) -> "Blocks":
        """Co-locate duplicate texts in one block, salting large groups into splits of about half a block."""
        hashed_df = self.rows.withColumn("text_hash", F.xxhash64("text"))
        group_bytes = F.sum(F.octet_length("text") + _ROW_BYTES)
        salt_counts = hashed_df.groupBy("text_hash").agg(
            F.ceil(2 * group_bytes / block_bytes).alias("parts")
        )
        salt = F.pmod(F.xxhash64("doc_id"), "parts")
        block = F.pmod(F.xxhash64("text_hash", salt), F.lit(self.count)).alias("block")
        joined_df = lookup_join(
            hashed_df, salt_counts.where("parts > 1"), ["text_hash"]
        )
        return replace(self, rows=joined_df.select("doc_id", "text", block))

    def apply(
        self, func: Callable[[pa.RecordBatch], Columns], schema: str
    ) -> DataFrame:
        """Apply `func` to each sorted block and return the resulting rows."""
        identity = self.identity
        output_schema = arrow_schema(schema)

        def process_block(block: pa.Table) -> pa.Table:
            return pa.table(
                conform_batch(func(_sort_block(block, identity)), output_schema)
            )

        return repartition_and_group(self.rows, "block", self.count).applyInArrow(
            process_block, schema
        )

    def apply_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup with `other_df` on `block` and apply `func` to each sorted block and its matching rows."""
        identity = self.identity
        output_schema = arrow_schema(schema)

        def process_block(block: pa.Table, other: pa.Table) -> pa.Table:
            return pa.table(
                conform_batch(
                    func(_sort_block(block, identity), to_record_batch(other)),
                    output_schema,
                )
            )

        blocks, other_groups = (
            repartition_and_group(df, "block", self.count)
            for df in (self.rows, other_df)
        )
        return blocks.cogroup(other_groups).applyInArrow(process_block, schema)


def to_record_batch(table: pa.Table) -> pa.RecordBatch:
    """Combine a table's chunks into a single record batch."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )


def _sort_block(block: pa.Table, identity: tuple[str, ...]) -> pa.RecordBatch:
    return to_record_batch(block).sort_by([(name, "ascending") for name in identity])
