"""Find and remove benchmark passages in training text.

The benchmark's normalized word windows are broadcast as a hash set. Each task scans its documents' windows
against it and verifies every hit word by word, so the corpus is never shuffled.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.expressions import evaluate_once
from rosterforge.llm import arrays
from rosterforge.llm.batches import Columns, add_columns, to_record_batch, text_or_empty
from rosterforge.llm.spans import replace_spans, prefix_scan
from rosterforge.llm.words import LETTERS_AND_DIGITS, Words, join_phrases
from rosterforge.scale.checkpoints import materialize_as_parquet

WINDOW_WORDS = 10
# Maximum benchmark text per broadcast. The broadcast index is about twelve times as large as its text.
BROADCAST_TEXT_BYTES = 8 << 20

_SPANS = "array<struct<start int, end int, first_word int, end_word int>>"
_HITS = f"struct<n_words long, spans {_SPANS}, item_ids array<string>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Annotate documents with matches of the `window`-word n-grams in `benchmark` (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    `window` forms a single window, and one that is null or has no words is ignored. Adds or replaces:

    - `n_words` and `n_hit`: the total and matched word counts, both 0 for a null text;
    - `spans`: the hits in order, in code points (`start`, `end`) and words (`first_word`, `end_word`);
    - `item_ids`: distinct matching item ids, sorted as strings. Items with a null id match but are not listed.

    Each row is checked independently. A benchmark larger than `broadcast_bytes` is split into batches of up
    to that size, each taking one pass over the documents. Spans can overlap only in that case.
    """
    scanned_df, hits_col = _add_benchmark_hits(
        documents, benchmark, window, broadcast_bytes
    )
    hits = F.col(hits_col)
    columns = {
        "n_words": hits["n_words"],
        "n_hit": _count_covered_words(hits["spans"]),
        "spans": hits["spans"],
        "item_ids": F.sort_array(F.array_distinct(F.array_compact(hits["item_ids"]))),
    }
    return scanned_df.withColumns(columns).drop(hits_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Drop rows flagged by `find_contamination`. Rows with null text and all columns are preserved."""
    scanned_df, hits_col = _add_benchmark_hits(
        documents, benchmark, window, broadcast_bytes
    )
    return scanned_df.filter(F.size(F.col(hits_col)["spans"]) == 0).drop(hits_col)


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Remove the `find_contamination` spans from `text`, preserving all rows, nulls and other columns."""
    scanned_df, hits_col = _add_benchmark_hits(
        documents, benchmark, window, broadcast_bytes
    )
    return scanned_df.withColumn(
        "text", replace_spans(F.col("text"), F.col(hits_col)["spans"], "")
    ).drop(hits_col)


def _add_benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window: int, max_bytes: int
) -> tuple[DataFrame, str]:
    """Add a uniquely named column of benchmark hits, and return the DataFrame and that column's name."""
    hits_col = None
    for items in _iter_benchmark_batches(benchmark, max_bytes):
        broadcast_index = documents.sparkSession.sparkContext.broadcast(
            _BenchmarkWindowIndex(items, window)
        )
        prev_col, hits_col = hits_col, f"hits_{uuid.uuid4().hex}"

        def find_hits(
            texts: pa.Array, broadcast_index=broadcast_index, hits_col=hits_col
        ) -> Columns:
            return {hits_col: broadcast_index.value.find_in(texts)}

        documents = (
            materialize_as_parquet(documents, "scanned") if prev_col else documents
        )
        documents = add_columns(
            documents, text_or_empty(), find_hits, f"{hits_col} {_HITS}"
        )
        if prev_col:
            documents = documents.withColumn(
                hits_col, _merge_hits(F.col(prev_col), F.col(hits_col))
            ).drop(prev_col)
    return documents, hits_col


def _iter_benchmark_batches(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield deduplicated items in batches, checking that all fit in `max_bytes` before collecting any."""
    typed_df = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    )
    items = typed_df.distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    num_batches = 1
    while True:
        batch_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_batches))
        sizes = items.groupBy(batch_id).agg(
            F.sum(item_bytes).alias("part"), F.max(item_bytes).alias("item")
        )
        largest_batch, largest_item = sizes.select(F.max("part"), F.max("item")).first()
        if (largest_batch or 0) <= max_bytes:
            break
        if largest_item > max_bytes:
            raise ValueError(
                f"A benchmark item of {largest_item} bytes needs a larger broadcast_bytes"
            )
        num_batches = -(-num_batches * largest_batch // max_bytes)
    for i in range(num_batches):
        yield to_record_batch(items.filter(batch_id == i).toArrow())


def _merge_hits(previous: Column, current: Column) -> Column:
    spans = F.sort_array(F.concat(previous["spans"], current["spans"]))
    item_ids = F.array_union(previous["item_ids"], current["item_ids"])
    return current.withField("spans", spans).withField("item_ids", item_ids)


def _count_covered_words(spans: Column) -> Column:
    def sum_coverage(running_max_end: Column) -> Column:
        def count_new_words(span: Column, i: Column) -> Column:
            return running_max_end[i] - F.greatest(
                span["first_word"], F.get(running_max_end, i - 1)
            )

        return F.aggregate(
            F.transform(spans, count_new_words),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )

    return evaluate_once(prefix_scan(spans["end_word"], F.greatest), sum_coverage)


class _BenchmarkWindowIndex:
    """Benchmark windows sorted by hash, with an index from each hash to its run of windows."""

    def __init__(self, items: pa.RecordBatch, window: int):
        words = Words(items["text"], LETTERS_AND_DIGITS)
        starts, sizes, hashes = words.shingles(window)
        order = np.argsort(hashes)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        self._hash_set = arrays.HashIndex(unique_hashes)
        self._runs = arrays.lengths_to_offsets(counts)
        self._starts = starts[order]
        self._sizes = sizes[order]
        self._sizes_in_use = np.unique(sizes).tolist()
        self._strings = words.strings
        self._offsets = words.offsets
        self._item_ids = items["item_id"]

    def find_in(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched spans and matching item ids for each text."""
        words = Words(texts, LETTERS_AND_DIGITS)
        is_hit = np.zeros(len(words), bool)
        pairs = np.zeros((2, 0), np.int64)
        for size in self._sizes_in_use:
            starts = words.window_starts(size)
            runs = self._hash_set.find(words.window_hashes(size)[starts])
            if (runs >= 0).any():
                starts, new_pairs = self._verify(
                    words, starts[runs >= 0], size, runs[runs >= 0]
                )
                is_hit |= arrays.interval_mask(len(words), starts, starts + size)
                pairs = np.hstack([pairs, new_pairs])
        rows, items = np.unique(pairs, axis=1)
        span_starts, span_ends = arrays.find_true_runs(is_hit, words.offsets)
        doc_starts = words.offsets[arrays.find_row_indices(words.offsets, span_starts)]
        span_fields = words.character_spans(span_starts, span_ends)
        span_fields |= {
            "first_word": span_starts - doc_starts,
            "end_word": span_ends - doc_starts,
        }
        spans = arrays.struct_lists(
            np.searchsorted(span_starts, words.offsets), **span_fields
        )
        item_ids = arrays.lists(
            self._item_ids.take(items), np.searchsorted(rows, np.arange(len(texts) + 1))
        )
        return pa.StructArray.from_arrays(
            [words.counts, spans, item_ids], ["n_words", "spans", "item_ids"]
        )

    def _verify(
        self, words: Words, starts: np.ndarray, size: int, runs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter out hash collisions, returning the verified window starts and (text, item) index pairs."""
        candidates = join_phrases(words.strings, starts, np.full(len(starts), size))
        _, first_idx, phrase_ids = np.unique(
            arrays.dense_ids(candidates), return_index=True, return_inverse=True
        )
        # Compare each distinct phrase once against every benchmark window that shares its hash.
        lo = self._runs[runs[first_idx]]
        hi = self._runs[runs[first_idx] + 1]
        phrase_idx = arrays.lengths_to_row_indices(hi - lo)
        window_idx = arrays.concat_ranges(lo, hi - lo)
        item_phrases = join_phrases(
            self._strings, self._starts[window_idx], self._sizes[window_idx]
        )
        is_equal = pc.equal(
            candidates.take(first_idx[phrase_idx]), item_phrases
        ).to_numpy(zero_copy_only=False)
        items = arrays.find_row_indices(
            self._offsets, self._starts[window_idx[is_equal]]
        )
        match_counts = np.bincount(phrase_idx[is_equal], minlength=len(first_idx))

        rows, phrases = np.unique(
            [arrays.find_row_indices(words.offsets, starts), phrase_ids], axis=1
        )
        matched_items = items[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(match_counts)[phrases], match_counts[phrases]
            )
        ]
        return starts[match_counts[phrase_ids] > 0], np.stack(
            [np.repeat(rows, match_counts[phrases]), matched_items]
        )
