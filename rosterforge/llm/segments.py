"""Co-locate candidate duplicate passages of a corpus without shuffling every window.

A window's anchor is its n-gram with the minimum hash (winnowing; Schleimer et al., SIGMOD 2003), so identical
windows have the same anchor. Consecutive windows usually share an anchor and form a segment. Only anchors are
counted corpus-wide, and only segments with a recurring anchor are shuffled to its shard and compared.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterforge.llm import arrays
from rosterforge.llm.batches import (
    PORTION_BYTES,
    Columns,
    arrow_schema,
    conform_batch,
    repartition_and_group,
)

# Returns the hashes of the n-grams or windows that start at the given positions.
HashLookup = Callable[[slice | np.ndarray], np.ndarray]
# Takes segments and returns the deduplicated segments plus the final result rows for the duplicates.
SegmentDeduplicator = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, Columns]]

# An anchor above this count could skew its shard, so each of its windows is partitioned by its own hash.
HOT_ANCHOR_COUNT = 10_000

_STRIDE_BITS = 15


@dataclass
class Segments:
    """Runs of consecutive windows that share an anchor, stored as parallel arrays.

    `starts` holds the start positions, `windows` the window counts, `keys` the anchor hashes and `shifts`
    each anchor's offset within the segment's first window.
    """

    starts: np.ndarray
    windows: np.ndarray
    shifts: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(
        cls, gram_hashes: HashLookup, offsets: np.ndarray, window: int, gram_size: int
    ) -> "Segments":
        """Group all windows of the texts into segments. Positions and lengths must use the same unit."""
        shifts = _anchor_shifts(gram_hashes, offsets[-1], window, gram_size)
        tail_lengths = np.minimum(np.diff(offsets), window - 1)
        is_window_start = np.ones(len(shifts), bool)
        is_window_start[
            arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)
        ] = False
        anchor_changes = np.flatnonzero(shifts[1:] + 1 != shifts[:-1]) + 1
        starts, ends = arrays.find_true_runs(
            is_window_start, np.concatenate([offsets, anchor_changes])
        )
        shifts = shifts[starts].astype(np.int64)
        return cls(
            starts, ends - starts, shifts, arrays.mix64(gram_hashes(starts + shifts))
        )

    def __getitem__(self, selection: np.ndarray) -> "Segments":
        return Segments(
            self.starts[selection],
            self.windows[selection],
            self.shifts[selection],
            self.keys[selection],
        )

    def recurring(
        self, counts: np.ndarray, window_hashes: HashLookup, hot_count: int
    ) -> "Segments":
        """Return segments with an anchor count above 1, splitting hot-anchor segments into single windows."""
        regular = self[(counts > 1) & (counts <= hot_count)]
        hot = self[counts > max(hot_count, 1)]
        if not len(hot.starts):
            return regular
        starts = arrays.concat_ranges(hot.starts, hot.windows)
        keys = arrays.mix64(window_hashes(starts))
        hot_windows = Segments(
            starts, np.ones_like(starts), np.zeros_like(starts), keys
        )
        return Segments(
            *map(
                np.concatenate, zip(astuple(regular), astuple(hot_windows), strict=True)
            )
        )

    def shards(self, num_shards: int) -> np.ndarray:
        """Return each segment's shard id: its key modulo `num_shards`."""
        return (self.keys % np.uint64(num_shards)).view(np.int64)


def document_order(block: pa.RecordBatch) -> np.ndarray:
    """Return each document's `doc_id` as a sort key. Null ids sort last and tie with each other."""
    return block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def compare_in_shards(
    segments: DataFrame,
    num_shards: int,
    deduplicate: SegmentDeduplicator,
    compare: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `deduplicate` and then `compare` to each shard, and return the result rows of both.

    Segments are deduplicated incrementally as the shard streams in, so a passage that occurs in every block
    uses no more memory than one that occurs in two.
    """
    output_schema = arrow_schema(schema)

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, max_bytes = [], 2 * PORTION_BYTES
        for batch in batches:
            if sum(buffered.nbytes for buffered in buffer) > max_bytes:
                distinct, duplicates = deduplicate(pa.concat_batches(buffer))
                yield conform_batch(duplicates, output_schema)
                buffer, max_bytes = [distinct], max(max_bytes, 2 * distinct.nbytes)
            buffer.append(batch)
        distinct, duplicates = deduplicate(pa.concat_batches(buffer))
        yield conform_batch(duplicates, output_schema)
        yield conform_batch(compare(distinct), output_schema)

    return repartition_and_group(segments, "shard", num_shards).applyInArrow(
        process_shard, schema
    )


def _anchor_shifts(
    gram_hashes: HashLookup, size: int, window: int, gram_size: int
) -> np.ndarray:
    """Return the offset of the leftmost minimum-hash n-gram in each window, using cache-sized strides."""
    shifts = np.zeros(size, np.int16)
    grams_per_window = window - gram_size + 1
    stride = 1 << _STRIDE_BITS
    position_mask = np.uint64((2 << _STRIDE_BITS) - 1)
    positions = np.arange(stride + grams_per_window, dtype=np.uint64)
    for start in range(0, size - window + 1, stride):
        num_windows = min(stride, size - window + 1 - start)
        minima = (
            gram_hashes(slice(start, start + num_windows + grams_per_window - 1))
            & ~position_mask
        )
        minima |= positions[: len(minima)]
        width = 1
        while step := min(width, grams_per_window - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        shifts[start : start + num_windows] = (minima & position_mask) - positions[
            :num_windows
        ]
    return shifts
