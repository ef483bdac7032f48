"""Remove byte substrings that also occur in an earlier document, using a sharded suffix array.

Suffixes are truncated to `min_length` bytes and partitioned into shards by anchor (see `segments`), which
prunes those that cannot have a duplicate. Identical substrings are adjacent in a shard's suffix array, and
only the occurrences in the earliest document are kept.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rosterforge.llm import arrays
from rosterforge.llm.batches import (
    PORTION_BYTES,
    Blocks,
    Columns,
    arrow_schema,
    conform_batch,
)
from rosterforge.llm.key_counts import resolve_counts, look_up_counts
from rosterforge.llm.segments import (
    HOT_ANCHOR_COUNT,
    HashLookup,
    Segments,
    compare_in_shards,
    document_order,
)
from rosterforge.llm.suffix_sort import Suffixes
from rosterforge.scale.checkpoints import materialize_as_parquet

MIN_LENGTH = 50

# A run of consecutive windows. Positions are byte offsets into a block's concatenated texts.
_LOCATION_FIELDS = "start int, windows int"
# Rows with a null text pass through to their source block. Each holds either a duplicate run found within the
# block, or `twins`: the segments identical to a representative with the same `doc_id`, packed as
# (start, representative's start, window count) triples.
_SEGMENTS_SCHEMA = f"shard int, block int, {_LOCATION_FIELDS}, doc_id long, key int, shift int, text binary, twins binary"
_REMOVALS_SCHEMA = f"block long, {_LOCATION_FIELDS}, twins binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    *,
    hot_count: int = HOT_ANCHOR_COUNT,
    block_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Remove every `min_length`-byte substring that also occurs in a document with a smaller `doc_id`.

    Texts are UTF-8. Duplicates are detected on the original input, and repeats within one document are kept.
    Returns only `doc_id`, `n_bytes`, `n_removed`, the removed `spans` (byte offsets, `end` exclusive) and the
    `kept` bytes, which may be split mid-character. A null text is treated as empty. Rows with the same id,
    including duplicate rows, are not deduplicated against each other, and null ids sort last.

    `hot_count` and `block_bytes` affect only performance, not the result.
    """
    if not 8 <= min_length <= 4_096:
        raise ValueError("min_length must be between 8 and 4096 bytes")
    blocks = Blocks.of_documents(documents, block_bytes).with_copies_together(
        block_bytes
    )
    job = _SuffixDedupJob(
        min_length, hot_count, blocks.count, arrow_schema(_SEGMENTS_SCHEMA)
    )
    segments = blocks.apply_with(
        look_up_counts(blocks, job.anchors), job.offer, _SEGMENTS_SCHEMA
    )
    removals = materialize_as_parquet(
        compare_in_shards(
            segments, job.shards, _deduplicate_segments, job.compare, _REMOVALS_SCHEMA
        ),
        "removals",
    )
    return blocks.apply_with(removals, job.remove, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _SuffixDedupJob:
    """The deduplication steps that run on executors."""

    length: int
    hot_count: int
    shards: int
    segment_types: pa.Schema

    def anchors(self, block: pa.RecordBatch) -> np.ndarray:
        """Return the distinct anchors of each document."""
        segments = self._cut(block)
        row_indices = arrays.find_row_indices(
            arrays.flat_bytes(block["text"])[1], segments.starts
        )
        order, offsets = arrays.group_hashes(
            segments.keys + row_indices.view(np.uint64)
        )
        return segments.keys[order[offsets[:-1]]]

    def offer(self, block: pa.RecordBatch, anchor_counts: pa.RecordBatch) -> Columns:
        """Emit a block's distinct candidate segments, plus pass-through rows describing their duplicates."""
        data, offsets = arrays.flat_bytes(block["text"])
        segments = self._cut(block)
        window_hashes = _hashes(data, self.length)
        segments = segments.recurring(
            resolve_counts(segments.keys, anchor_counts), window_hashes, self.hot_count
        )
        doc_ids = document_order(block)[
            arrays.find_row_indices(offsets, segments.starts)
        ]
        candidates = self._rows(
            block,
            shard=segments.shards(self.shards),
            start=segments.starts,
            windows=segments.windows,
            doc_id=doc_ids,
            key=(segments.keys >> 33).astype(np.int32),
            shift=segments.shifts,
            text=_substrings(data, segments.starts, segments.windows + self.length - 1),
        )
        # Blocks are in document order, so a segment's first occurrence has the smallest `doc_id`.
        ranks = _rank_segments(candidates)
        first_indices = np.unique(ranks, return_index=True)[1][ranks]
        is_first = first_indices == np.arange(len(first_indices))
        is_in_later_doc = doc_ids > doc_ids[first_indices]
        starts, ends = arrays.find_true_runs(
            _run_mask(len(data), candidates.filter(is_in_later_doc)), offsets
        )
        local_removals = self._rows(block, start=starts, windows=ends - starts)
        triples = np.stack(
            [segments.starts, segments.starts[first_indices], segments.windows], axis=1
        )
        same_id_duplicates = self._rows(
            block,
            twins=pa.array(
                [triples[~is_first & ~is_in_later_doc].astype("<i4").tobytes()]
            ),
        )
        return pa.concat_batches(
            [candidates.filter(is_first), local_removals, same_id_duplicates]
        )

    def compare(self, segments: pa.RecordBatch) -> Columns:
        """Find runs of duplicate windows by sorting all suffixes of the distinct segments sharing an anchor.

        Suffixes are first bucketed by anchor position and by their leading and trailing bytes, which avoids
        most comparisons around a passage that occurs in many contexts.
        """
        anchor_ids = arrays.dense_ids(segments["key"])
        segments = segments.filter(np.bincount(anchor_ids)[anchor_ids] > 1)
        data, offsets = arrays.flat_bytes(segments["text"])
        window_counts = np.diff(offsets) - self.length + 1
        segment_ids = arrays.lengths_to_row_indices(window_counts)
        window_offsets = arrays.concat_ranges(0, window_counts)
        starts = offsets[segment_ids] + window_offsets
        uint64_view = arrays.sliding_uint64_view(data)
        buckets = _pack_anchor_positions(segments)[segment_ids] - window_offsets.view(
            np.uint64
        )
        for positions in (starts, starts + self.length - 8):
            buckets = arrays.mix64(
                arrays.GOLDEN_RATIO_64 * buckets + uint64_view[positions]
            )
        ranks = Suffixes(data, starts, np.full(len(starts), self.length)).ranks(buckets)
        is_in_later_doc = ~arrays.is_group_min(
            ranks, segments["doc_id"].to_numpy()[segment_ids]
        )
        run_starts, run_ends = arrays.find_true_runs(
            is_in_later_doc, arrays.lengths_to_offsets(window_counts)
        )
        return {
            "block": segments["block"].take(segment_ids[run_starts]),
            "start": segments["start"].to_numpy()[segment_ids[run_starts]]
            + window_offsets[run_starts],
            "windows": run_ends - run_starts,
            "twins": pa.nulls(len(run_starts)),
        }

    def remove(self, block: pa.RecordBatch, removals: pa.RecordBatch) -> Columns:
        """Remove the duplicate spans from a block's documents."""
        data, offsets = arrays.flat_bytes(block["text"])
        run_starts, run_ends = arrays.find_true_runs(
            _repeated_window_mask(len(data), removals), offsets
        )
        is_removed = arrays.interval_mask(
            len(data), run_starts, run_ends + self.length - 1
        )
        is_removed |= np.repeat(self._is_copy(block), np.diff(offsets))
        starts, ends = arrays.find_true_runs(is_removed, offsets)
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = offsets[arrays.find_row_indices(offsets, starts)]
        cumulative_removed = arrays.lengths_to_offsets(ends - starts)[span_offsets]
        return {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(cumulative_removed),
            "spans": arrays.struct_lists(
                span_offsets, start=starts - doc_starts, end=ends - doc_starts
            ),
            "kept": arrays.binaries(data[~is_removed], offsets - cumulative_removed),
        }

    def _rows(
        self, block: pa.RecordBatch, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Build segment rows. `shard` and `block` default to the block id; other omitted columns are null."""
        num_rows = len(next(iter(columns.values())))
        block_ids = pa.repeat(block["block"][0], num_rows)
        nulls = pa.nulls(num_rows)
        defaults = dict.fromkeys(self.segment_types.names, nulls) | {
            "shard": block_ids,
            "block": block_ids,
        }
        return conform_batch(defaults | columns, self.segment_types)

    def _is_copy(self, block: pa.RecordBatch) -> np.ndarray:
        """Flag texts of at least `length` bytes that exactly duplicate an earlier document in the block.

        These are removed entirely and contribute no new suffixes.
        """
        is_first = arrays.is_group_min(
            arrays.dense_ids(block["text"]), document_order(block)
        )
        return ~is_first & (pc.binary_length(block["text"]).to_numpy() >= self.length)

    def _cut(self, block: pa.RecordBatch) -> Segments:
        data, offsets = arrays.flat_bytes(block["text"])
        gram_size = 8 * max(self.length // 16, 1)
        segments = Segments.of(
            _hashes(data, gram_size), offsets, self.length, gram_size
        )
        return segments[
            ~self._is_copy(block)[arrays.find_row_indices(offsets, segments.starts)]
        ]


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split segments into earliest occurrences and duplicates to remove.

    Pass-through rows (null text) are returned unchanged with the duplicates.
    """
    is_passthrough = pc.is_null(segments["text"])
    passthrough_rows = segments.filter(is_passthrough)
    segments = segments.filter(pc.invert(is_passthrough))
    is_first = arrays.is_group_min(
        _rank_segments(segments), segments["doc_id"].to_numpy()
    )
    return segments.filter(is_first), pa.concat_batches(
        [passthrough_rows, segments.filter(~is_first)]
    )


def _rank_segments(segments: pa.RecordBatch) -> np.ndarray:
    """Rank segments by sorting only their full-length suffixes, so identical segments share a rank."""
    data, offsets = arrays.flat_bytes(segments["text"])
    return Suffixes(data, offsets[:-1], np.diff(offsets)).ranks(
        arrays.mix64(_pack_anchor_positions(segments))
    )


def _repeated_window_mask(size: int, removals: pa.RecordBatch) -> np.ndarray:
    """Flag the bytes that start a duplicate window. Segments in `twins` copy their representative's flags."""
    is_repeated = _run_mask(size, removals.filter(pc.is_null(removals["twins"])))
    starts, representative_starts, window_counts = (
        arrays.flat_bytes(removals["twins"])[0].view("<i4").reshape(-1, 3).T
    )
    is_repeated[arrays.concat_ranges(starts, window_counts)] = is_repeated[
        arrays.concat_ranges(representative_starts, window_counts)
    ]
    return is_repeated


def _run_mask(size: int, runs: pa.RecordBatch) -> np.ndarray:
    starts = runs["start"].to_numpy()
    return arrays.interval_mask(size, starts, starts + runs["windows"].to_numpy())


def _pack_anchor_positions(segments: pa.RecordBatch) -> np.ndarray:
    """Pack each segment's anchor key and anchor offset into a single integer."""
    key, shift = (
        segments[name].to_numpy().astype(np.uint64) for name in ("key", "shift")
    )
    return key << 16 | shift


def _substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    width = sizes.max(initial=1)
    rows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)[
        starts
    ]
    return arrays.binaries(
        rows[np.arange(width) < sizes[:, None]], arrays.lengths_to_offsets(sizes)
    )


def _hashes(data: np.ndarray, length: int) -> HashLookup:
    """Return a cheap hash function for substrings of `length` bytes (at least 8).

    The hashes are used only for partitioning, so collisions affect performance but not correctness.
    """
    uint64_view = arrays.sliding_uint64_view(data)

    def compute_hashes(starts: slice | np.ndarray) -> np.ndarray:
        hashes = uint64_view[length - 8 :][starts] * arrays.GOLDEN_RATIO_64
        for offset in range(0, length - 8, 8):
            hashes += uint64_view[offset:][starts]
            hashes *= arrays.GOLDEN_RATIO_64
        return hashes

    return compute_hashes
