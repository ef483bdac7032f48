"""Store a tokenized corpus as binary files with random access to any token, without decoding its neighbours.

A folder contains `shards/*.dac` and the Parquet table `index`, which lists each shard with the corpus offset
of its first token. Only indexed shards are read, so orphan files from failed or retried tasks are harmless.

A shard consists of little-endian 64-bit words: the magic bytes `TOKDAC01`, the section count, each section's
size in words, and the sections. These are the document ids, their null mask, their token offsets, each
level's width and count, and then each level's chunks, continuation bitmap and rank directory (see
`addressable_codes`). Tasks access the folder through Arrow, so it may be on a shared mount, HDFS, S3 or GCS.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterforge import paths
from rosterforge.llm import addressable_codes, arrays
from rosterforge.llm.addressable_codes import Level
from rosterforge.llm.batches import (
    arrow_schema,
    conform_batch,
    select_id_and_text,
    rebatch_by_size,
)
from rosterforge.llm.word_encoder import WordEncoder
from rosterforge.scale.checkpoints import materialize_as_parquet
from rosterforge.scale.groups import repartition_for_compute
from rosterforge.scale.joins import skewed_join

# BPE vocabularies give the most frequent tokens the smallest ids, most of which fit in the first level.
CHUNK_WIDTHS = (10, 3, 3, 15)
# Larger tasks see more repeated words, which improves the encoder's cache hit rate.
TASK_TEXT_BYTES = 256 << 20

_MAGIC = b"TOKDAC01"
_BATCHES_PER_SHARD = 3
_PAGE_WORDS = 512
# Bin size, in tokens, of the range join that maps positions to shards.
_LOOKUP_TOKENS = 1 << 20
_SHARDS_SCHEMA = "task int, file string, start long, n_tokens long, n_documents long"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    widths: Sequence[int] = CHUNK_WIDTHS,
    task_bytes: int = TASK_TEXT_BYTES,
) -> "TokenFiles":
    """Tokenize texts with a local `tokenizers` file, append `end_id` to each, and write in `doc_id` order.

    A null or empty text is encoded as just `end_id`. Rows with the same id are all written, ordered by text
    hash, and null ids sort last. Other columns are ignored. Empty input produces an empty index. Raises
    `FileExistsError` if the folder already has an index.
    """
    spark = documents.sparkSession
    token_files = TokenFiles(documents.sparkSession, folder)
    if paths.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    uri = token_files.shards_uri
    output_schema = arrow_schema(_SHARDS_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(tokenizer.value)
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_index, shard_batches in enumerate(
            batched(rebatch_by_size(batches, "text"), _BATCHES_PER_SHARD)
        ):
            doc_ids, texts = pa.concat_batches(shard_batches).columns
            token_ids, offsets = encoder.encode(texts)
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            lengths = np.diff(offsets) + 1
            file_name = f"{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex}.dac"
            _write_shard(
                f"{uri}/{file_name}",
                doc_ids,
                lengths,
                addressable_codes.encode(token_ids, widths),
            )
            yield pa.record_batch(
                [
                    [partition_id],
                    [file_name],
                    [start],
                    [len(token_ids)],
                    [len(lengths)],
                ],
                schema=output_schema,
            )
            start += len(token_ids)
        # The Python worker is reused across tasks, and Arrow would retain the freed memory while it is idle.
        del encoder
        pa.default_memory_pool().release_unused()

    texts = select_id_and_text(documents).withColumn("text", F.make_valid_utf8("text"))
    total_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // task_bytes)
    )
    sort_keys = (F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    _assign_global_offsets(
        materialize_as_parquet(
            sorted_texts.mapInArrow(write_partition, _SHARDS_SCHEMA), "shards"
        )
    ).write.parquet(f"{folder}/index")
    return token_files


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder written by `write_token_files`."""

    spark: SparkSession
    folder: str

    @property
    def shards_uri(self) -> str:
        """The URI of the directory that contains the shard files."""
        return paths.to_uri(self.spark, f"{self.folder}/shards")

    def index(self) -> DataFrame:
        """Return each shard's `file`, `start`, `n_tokens` and `n_documents`."""
        return self.spark.read.parquet(paths.literal(f"{self.folder}/index"))

    def documents(self, packed: bool = False) -> DataFrame:
        """Return `doc_id`, `start` and `token_ids` (an array or, if `packed`, little-endian int32 bytes)."""
        schema = (
            f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
        )
        uri = self.shards_uri
        output_schema = arrow_schema(schema)
        split_by_offsets = arrays.binaries if packed else arrays.lists

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with paths.open_in_task(f"{uri}/{entry['file']}") as file:
                    (doc_ids, is_null, offsets), levels = _read_shard(file)
                    offsets = offsets[:].view(np.int64)
                    columns = {
                        "doc_id": pa.array(
                            doc_ids[:].view(np.int64), mask=is_null[:] > 0
                        ),
                        "start": entry["start"] + offsets[:-1],
                        "token_ids": split_by_offsets(
                            addressable_codes.decode(levels).astype("<i4"), offsets
                        ),
                    }
                yield conform_batch(columns, output_schema)

        return repartition_for_compute(self.index(), "file").mapInArrow(
            read_documents, schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each corpus `position`. Null and out-of-range positions are dropped."""
        schema = "position long, token_id int"
        uri = self.shards_uri
        output_schema = arrow_schema(schema)

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_positions = batch["position"].to_numpy()
                starts = batch["start"].to_numpy()
                for start, row_index in zip(
                    *np.unique(starts, return_index=True), strict=True
                ):
                    shard_positions = batch_positions[starts == start]
                    with paths.open_in_task(
                        f"{uri}/{batch['file'][row_index]}"
                    ) as file:
                        token_ids = addressable_codes.values_at(
                            _read_shard(file)[1], shard_positions - start
                        )
                    yield conform_batch(
                        {"position": shard_positions, "token_id": token_ids},
                        output_schema,
                    )

        first = F.col("start")
        last = F.col("start") + F.col("n_tokens") - 1
        position = F.col("position")
        first_bin, last_bin, position_bin = (
            F.call_function("div", col, F.lit(_LOOKUP_TOKENS))
            for col in (first, last, position)
        )
        shards = self.index().withColumn(
            "range", F.explode(F.sequence(first_bin, last_bin))
        )
        binned_positions = positions.select(
            position.cast("long").alias("position")
        ).withColumn("range", position_bin)
        matched_positions = skewed_join(
            binned_positions, shards, ["range"], "inner"
        ).filter(position.between(first, last))
        return matched_positions.sortWithinPartitions("position").mapInArrow(
            read_tokens, schema
        )


def _assign_global_offsets(shards: DataFrame) -> DataFrame:
    """Convert task-local shard starts to global offsets. The unpartitioned window has only a row per task."""
    task_totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offset = F.sum("total").over(Window.orderBy("task")) - F.col("total")
    shards_with_offsets = shards.join(
        task_totals.select("task", task_offset.alias("before")), "task"
    )
    return shards_with_offsets.withColumn(
        "start", F.col("start") + F.col("before")
    ).drop("task", "before")


def _write_shard(
    uri: str, doc_ids: pa.Array, lengths: np.ndarray, levels: list[Level]
) -> None:
    sections = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().cast(pa.int64()).to_numpy(),
        arrays.lengths_to_offsets(lengths),
        np.array([(level.width, level.count) for level in levels]).ravel(),
        *(
            words
            for level in levels
            for words in (level.chunks, level.goes_on, level.ranks)
        ),
    ]
    filesystem, path = paths.resolve_arrow_path(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as file:
        file.write(_MAGIC)
        for words in (np.array([len(sections), *map(len, sections)]), *sections):
            file.write(words.tobytes())


def _read_shard(file: pa.NativeFile) -> tuple[list["_Section"], list[Level]]:
    """Read only the shard header and return lazy views of the three document sections and the levels."""
    if file.read_at(len(_MAGIC), 0) != _MAGIC:
        raise ValueError("This is not a token shard")
    sizes = _Section(file, 2, int(_Section(file, 1, 1)[:][0]))[:].view(np.int64)
    starts = 2 + len(sizes) + arrays.lengths_to_offsets(sizes)[:-1]
    sections = [
        _Section(file, *extent)
        for extent in zip(starts.tolist(), sizes.tolist(), strict=True)
    ]
    shapes = sections[3][:].reshape(-1, 2).tolist()
    levels = [
        Level(*shape, *parts)
        for shape, parts in zip(shapes, batched(sections[4:], 3), strict=True)
    ]
    return sections[:3], levels


@dataclass(frozen=True)
class _Section:
    """A file-backed array of 64-bit words that is read on demand."""

    file: pa.NativeFile
    begin: int
    size: int

    def __getitem__(self, selection: slice) -> np.ndarray:
        start, stop, _ = selection.indices(self.size)
        return np.frombuffer(
            self.file.read_at(8 * (stop - start), 8 * (self.begin + start)),
            "<u8",
            stop - start,
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the words at `indices`, reading each required page once."""
        pages, page_indices = np.unique(indices // _PAGE_WORDS, return_inverse=True)
        page_data = [
            self[page * _PAGE_WORDS : (page + 1) * _PAGE_WORDS]
            for page in pages.tolist()
        ]
        return np.concatenate([np.zeros(0, np.uint64), *page_data])[
            page_indices * _PAGE_WORDS + indices % _PAGE_WORDS
        ]
