"""Count 64-bit keys across a corpus in hash-partitioned tables, and join the counts back to the keys.

A corpus has several keys per word, too many to shuffle as one row each. Instead, each row holds one block's
distinct keys for one hash bucket, packed into a binary value. Pre-aggregating within each block also limits
skew from hot keys: however often a key occurs, its bucket receives it once per block.

With millions of blocks, a hot key's bucket would still be overloaded and rows would hold one key each. Blocks
are then grouped into shards for two-level aggregation. A combiner for each shard and hash range aggregates its
blocks' keys, looks up their counts and distributes the results back to the blocks. This bounds the rows per
group to about the square root of the number of blocks.
"""

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.llm import arrays
from rosterforge.llm.batches import (
    Blocks,
    Columns,
    arrow_schema,
    conform_batch,
    repartition_and_group,
    to_record_batch,
)
from rosterforge.scale.checkpoints import materialize_as_parquet
from rosterforge.scale.joins import union_by_name

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]

# Maximum number of blocks shuffled directly to the buckets, without combiners: 32 GB of text.
MAX_FAN_IN = 16_384

# Most counts are small and take one byte in `counts`. 255 means the count is the next entry of `large_counts`.
_COUNT_FIELDS = "counts binary, large_counts binary"
_COUNT_OVERFLOW = 255
_BLOCK_KEYS_SCHEMA = f"bucket long, block long, keys binary, {_COUNT_FIELDS}"
_COUNT_TABLE_SCHEMA = f"bucket long, keys binary, {_COUNT_FIELDS}"
_LOOKUP_RESULT_SCHEMA = f"bucket long, block long, {_COUNT_FIELDS}"


def look_up_counts(
    blocks: Blocks,
    extract_keys: KeyExtractor,
    corpus: Blocks | None = None,
    waves: int = 1,
) -> DataFrame:
    """Look up how often each block's keys occur in `corpus`, for `Blocks.apply_with` and `resolve_counts`.

    Without a corpus, counts come from `blocks` itself, and keys that occur only once are pruned from the table
    and get 0. Runs in `waves` passes, each handling one hash range and freeing its shuffle space before the next.
    """
    num_buckets = max(blocks.count, corpus.count if corpus else 0)
    min_count = 1 if corpus else 2
    num_shards = isqrt(num_buckets) if num_buckets > MAX_FAN_IN else 1
    num_ranges = -(-num_buckets // num_shards) * waves

    def count_and_join(query_keys: DataFrame, corpus_keys: DataFrame) -> DataFrame:
        return _join_counts(
            query_keys,
            _build_count_table(corpus_keys, min_count, num_buckets),
            num_buckets,
        )

    results = []
    for wave in range(waves):
        query_keys = _partition_block_keys(
            blocks, extract_keys, num_ranges, wave, waves
        )
        corpus_keys = (
            _partition_block_keys(corpus, extract_keys, num_ranges, wave, waves)
            if corpus
            else query_keys
        )
        if num_shards == 1:
            wave_results = count_and_join(query_keys, corpus_keys)
        else:
            combiner_id = F.col("bucket") * num_shards + F.col("block") % num_shards
            query_keys, corpus_keys = (
                df.withColumn("bucket", combiner_id) for df in (query_keys, corpus_keys)
            )
            combiner_results = count_and_join(
                *(
                    _pre_aggregate_counts(df, num_ranges * num_shards, num_buckets)
                    for df in (query_keys, corpus_keys)
                )
            )
            wave_results = _resolve_block_lookups(
                query_keys, combiner_results, num_buckets
            )
        results.append(materialize_as_parquet(wave_results, "key-counts"))
    return union_by_name(results)


def resolve_counts(
    keys: np.ndarray, lookup_results: pa.RecordBatch, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return each key's count from a block's lookup results. `keys` must match those used for the lookup.

    If `rows` is given, exclude a key's occurrences in its own row. It must be non-decreasing among equal keys.
    """
    order, offsets = arrays.group_hashes(keys)
    sorted_counts = np.repeat(
        _unpack_counts(lookup_results.sort_by("bucket")), np.diff(offsets)
    )
    if rows is not None:
        is_boundary = arrays.boundary_mask(rows[order])
        is_boundary[offsets] = True
        in_row_counts = np.diff(np.flatnonzero(is_boundary))
        sorted_counts -= np.minimum(
            np.repeat(in_row_counts, in_row_counts), sorted_counts
        )
    counts = np.empty_like(sorted_counts)
    counts[order] = sorted_counts
    return counts


def _partition_block_keys(
    blocks: Blocks, extract_keys: KeyExtractor, num_ranges: int, wave: int, waves: int
) -> DataFrame:
    """Count each block's keys for one wave and partition the distinct keys and counts by hash range."""

    def count_block_keys(block: pa.RecordBatch) -> Columns:
        keys = extract_keys(block)
        keys, counts = np.unique(
            keys.compress(_range_partition_ids(keys, waves) == wave), return_counts=True
        )
        return _cut(keys, counts, num_ranges, block["block"][0])

    return blocks.apply(count_block_keys, _BLOCK_KEYS_SCHEMA)


def _pre_aggregate_counts(
    block_keys: DataFrame, num_ranges: int, num_combiners: int
) -> DataFrame:
    """Sum counts by key in each combiner and split them into finer ranges, with the combiner id as `block`."""
    output_schema = arrow_schema(_BLOCK_KEYS_SCHEMA)

    def combine_counts(rows: pa.Table) -> pa.Table:
        rows = to_record_batch(rows)
        keys, counts = _sum_by_key(_unpack_keys(rows), _unpack_counts(rows))
        return pa.table(
            conform_batch(
                _cut(keys, counts, num_ranges, rows["bucket"][0]), output_schema
            )
        )

    return repartition_and_group(block_keys, "bucket", num_combiners).applyInArrow(
        combine_counts, _BLOCK_KEYS_SCHEMA
    )


def _resolve_block_lookups(
    block_keys: DataFrame, combiner_results: DataFrame, num_combiners: int
) -> DataFrame:
    """Map each combiner's lookup results back to its source blocks."""
    output_schema = arrow_schema(_LOOKUP_RESULT_SCHEMA)

    def fan_out(queries: pa.Table, results: pa.Table) -> pa.Table:
        queries = to_record_batch(queries)
        return pa.table(
            conform_batch(
                _build_lookup_results(
                    queries,
                    resolve_counts(_unpack_keys(queries), to_record_batch(results)),
                ),
                output_schema,
            )
        )

    result_groups = repartition_and_group(combiner_results, "block", num_combiners)
    return (
        repartition_and_group(block_keys, "bucket", num_combiners)
        .cogroup(result_groups)
        .applyInArrow(fan_out, _LOOKUP_RESULT_SCHEMA)
    )


def _build_count_table(
    block_keys: DataFrame, min_count: int, num_buckets: int
) -> DataFrame:
    """Aggregate counts incrementally into one row per bucket, so memory scales only with the distinct keys."""
    output_schema = arrow_schema(_COUNT_TABLE_SCHEMA)

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, np.uint64)
        counts = np.zeros(0, np.int64)
        for batch in batches:
            keys = np.append(keys, _unpack_keys(batch))
            counts = np.append(counts, _unpack_counts(batch))
            keys, counts = _sum_by_key(keys, counts)
        keys = keys[counts >= min_count]
        counts = counts[counts >= min_count]
        offsets = np.array([0, len(keys)])
        row = {"bucket": batch["bucket"][:1], "keys": arrays.binaries(keys, offsets)}
        yield conform_batch(row | _pack_counts(counts, offsets), output_schema)

    return repartition_and_group(block_keys, "bucket", num_buckets).applyInArrow(
        aggregate_bucket, _COUNT_TABLE_SCHEMA
    )


def _join_counts(
    block_keys: DataFrame, table: DataFrame, num_buckets: int
) -> DataFrame:
    """Run a left hash join per bucket. Results preserve key order, so the keys themselves can be omitted."""
    output_schema = arrow_schema(_LOOKUP_RESULT_SCHEMA)

    def join_bucket(probe_side: pa.Table, build_side: pa.Table) -> pa.Table:
        build_side = to_record_batch(build_side)
        index = arrays.HashIndex(_unpack_keys(build_side))
        counts = np.append(_unpack_counts(build_side), 0)
        results = (
            _build_lookup_results(batch, counts[index.find(_unpack_keys(batch))])
            for batch in probe_side.to_batches()
        )
        return pa.Table.from_batches(
            [conform_batch(columns, output_schema) for columns in results],
            output_schema,
        )

    key_groups, count_groups = (
        repartition_and_group(df, "bucket", num_buckets) for df in (block_keys, table)
    )
    return key_groups.cogroup(count_groups).applyInArrow(
        join_bucket, _LOOKUP_RESULT_SCHEMA
    )


def _cut(
    sorted_keys: np.ndarray, counts: np.ndarray, num_ranges: int, block_id: pa.Scalar
) -> Columns:
    bucket = _range_partition_ids(sorted_keys, num_ranges)
    offsets = np.flatnonzero(arrays.boundary_mask(bucket))
    return {
        "bucket": bucket[offsets[:-1]],
        "block": pa.repeat(block_id, len(offsets) - 1),
        "keys": arrays.binaries(sorted_keys, offsets),
        **_pack_counts(counts, offsets),
    }


def _build_lookup_results(queries: pa.RecordBatch, counts: np.ndarray) -> Columns:
    offsets = arrays.flat_bytes(queries["keys"])[1] // 8
    return {
        "bucket": queries["bucket"],
        "block": queries["block"],
        **_pack_counts(counts, offsets),
    }


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order, offsets = arrays.group_hashes(keys)
    return keys[order[offsets[:-1]]], np.diff(
        arrays.lengths_to_offsets(counts[order])[offsets]
    )


def _range_partition_ids(keys: np.ndarray, num_ranges: int) -> np.ndarray:
    """Assign each key to one of `num_ranges` equal-width ranges. Sorted keys yield sorted partition ids."""
    return ((keys >> 32) * np.uint64(num_ranges) >> 32).view(np.int64)


def _unpack_keys(rows: pa.RecordBatch) -> np.ndarray:
    return arrays.flat_bytes(rows["keys"])[0].view(np.uint64)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_idx = np.flatnonzero(counts >= _COUNT_OVERFLOW)
    return {
        "counts": arrays.binaries(
            np.minimum(counts, _COUNT_OVERFLOW).astype(np.uint8), offsets
        ),
        "large_counts": arrays.binaries(
            counts[overflow_idx], np.searchsorted(overflow_idx, offsets)
        ),
    }


def _unpack_counts(rows: pa.RecordBatch) -> np.ndarray:
    counts = arrays.flat_bytes(rows["counts"])[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW] = arrays.flat_bytes(rows["large_counts"])[0].view(
        np.int64
    )
    return counts
