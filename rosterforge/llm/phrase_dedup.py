"""Remove repeated word passages with Aho-Corasick automata.

1. Shuffle segments with a repeated anchor into shards (see `segments`). Each shard verifies word by word
   which passages are repeated and finds the first occurrence of each.
2. Repartition the passages by the document blocks that contain them and compile them into automata. This
   keeps automaton size independent of corpus size, and no block is scanned by an automaton with no match in it.
3. Scan every document with its block's automata to locate all occurrences, and remove all but the first.
"""

from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterforge.llm import arrays
from rosterforge.llm.batches import PORTION_BYTES, Blocks, Columns, split_by_size
from rosterforge.llm.key_counts import resolve_counts, look_up_counts
from rosterforge.llm.segments import (
    HOT_ANCHOR_COUNT,
    Segments,
    compare_in_shards,
    document_order,
)
from rosterforge.llm.words import Words, join_phrases
from rosterforge.scale.checkpoints import materialize_as_parquet

WINDOW_WORDS = 20

# Each word takes three trie nodes of about 60 bytes.
_AUTOMATON_WORDS = 300_000
# `start` is the word offset within the block; `word_no` is the word offset within the document.
_LOCATION_FIELDS = "block long, start int, windows int, recurs_in_block boolean"
_SEGMENTS_SCHEMA = f"shard int, {_LOCATION_FIELDS}, doc_id long, word_no int, has_copies boolean, text binary"
_PASSAGES_SCHEMA = f"{_LOCATION_FIELDS}, is_first boolean"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start int, end int>>, text binary"


def remove_repeated_phrases(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    hot_count: int = HOT_ANCHOR_COUNT,
    block_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` consecutive words that also occurs earlier.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by `doc_id`, then by
    position in the original input. Returns only `doc_id`, `n_words`, `n_removed`, the removed `spans` (code
    point offsets, `end` exclusive) and the cleaned `text`. Null text is treated as empty. Duplicate rows tie,
    so each keeps the text a single copy would keep; rows with a null id sort last.

    `hot_count` and `block_bytes` affect performance only.
    """
    if not 1 <= window <= 4_096:
        raise ValueError("The window must be between 1 and 4096 words")
    blocks = Blocks.of_documents(documents, block_bytes)
    job = _PhraseDedupJob(window, hot_count, blocks.count)
    segments = blocks.apply_with(
        look_up_counts(blocks, job.anchors), job.offer, _SEGMENTS_SCHEMA
    )
    passages = materialize_as_parquet(
        compare_in_shards(
            segments, job.shards, _deduplicate_segments, job.confirm, _PASSAGES_SCHEMA
        ),
        "passages",
    )
    cleaned = blocks.apply_with(passages, job.remove, _RESULT_SCHEMA)
    return cleaned.withColumn("text", cleaned["text"].cast("string"))


@dataclass(frozen=True)
class _PhraseDedupJob:
    """Executor-side steps of phrase deduplication."""

    window: int
    hot_count: int
    shards: int

    def anchors(self, block: pa.RecordBatch) -> np.ndarray:
        """Return the anchor key of every segment in the block."""
        return self._cut(Words(block["text"])).keys

    def offer(self, block: pa.RecordBatch, anchor_counts: pa.RecordBatch) -> Columns:
        """Return the block's distinct candidate segments, each at its first occurrence in the block."""
        words = Words(block["text"])
        segments = self._cut(words)
        counts = resolve_counts(segments.keys, anchor_counts)
        segments = segments.recurring(
            counts,
            lambda indices: words.window_hashes(self.window)[indices],
            self.hot_count,
        )
        rows = arrays.find_row_indices(words.offsets, segments.starts)
        candidates = {
            "shard": segments.shards(self.shards),
            "block": pa.repeat(block["block"][0], len(rows)),
            "start": segments.starts,
            "windows": segments.windows,
            "doc_id": document_order(block)[rows],
            "word_no": segments.starts - words.offsets[rows],
            "has_copies": np.zeros(len(rows), bool),
            "text": join_phrases(
                words.strings, segments.starts, segments.windows + self.window - 1
            ),
        }
        distinct = _deduplicate_segments(pa.record_batch(candidates))[0]
        return distinct.append_column("recurs_in_block", distinct["has_copies"])

    def confirm(self, segments: pa.RecordBatch) -> Columns:
        """Return a shard's runs of verified repeated windows, split into first and later occurrences."""
        words = Words(segments["text"])
        windows = segments["windows"].to_numpy()
        segment_indices = arrays.lengths_to_row_indices(windows)
        window_offsets = arrays.concat_ranges(0, windows)
        window_word_ids = np.lib.stride_tricks.sliding_window_view(
            arrays.dense_ids(words.strings), self.window
        )
        phrase_ids = arrays.dense_row_ids(
            window_word_ids[words.offsets[segment_indices] + window_offsets]
        )

        def get_window_values(name: str) -> np.ndarray:
            return segments[name].to_numpy(zero_copy_only=False)[segment_indices]

        is_repeated = (
            np.bincount(phrase_ids, 1 + get_window_values("has_copies"))[phrase_ids] > 1
        )
        is_first = arrays.is_group_min(
            phrase_ids,
            get_window_values("doc_id"),
            get_window_values("word_no") + window_offsets,
        )
        boundaries = np.flatnonzero(is_first[1:] != is_first[:-1]) + 1
        starts, ends = arrays.find_true_runs(
            is_repeated,
            np.concatenate([arrays.lengths_to_offsets(windows), boundaries]),
        )
        return {
            "block": get_window_values("block")[starts],
            "start": (get_window_values("start") + window_offsets)[starts],
            "windows": ends - starts,
            "recurs_in_block": get_window_values("recurs_in_block")[starts],
            "is_first": is_first[starts],
        }

    def remove(self, block: pa.RecordBatch, passages: pa.RecordBatch) -> Columns:
        """Locate the repeated passages in the block's documents and remove all but the first occurrences."""
        words = Words(block["text"])
        starts, windows = _merge_adjacent_passages(passages, words.offsets)
        sizes = windows + self.window - 1
        word_ids = arrays.dense_ids(words.strings)
        is_repeat_start = np.zeros(len(words), bool)
        for low, high in split_by_size(sizes, _AUTOMATON_WORDS):
            match_starts, match_sizes = _find_occurrences(
                word_ids, words.offsets, starts[low:high], sizes[low:high]
            )
            is_repeat_start |= arrays.interval_mask(
                len(words), match_starts, match_starts + match_sizes - self.window + 1
            )
        is_repeat_start[
            arrays.concat_ranges(*_places(passages.filter(passages["is_first"])))
        ] = False

        repeat_starts = np.flatnonzero(is_repeat_start)
        is_removed = arrays.interval_mask(
            len(words), repeat_starts, repeat_starts + self.window
        )
        span_starts, span_ends = arrays.find_true_runs(is_removed, words.offsets)
        span_offsets = np.searchsorted(span_starts, words.offsets)
        byte_starts = words.starts[span_starts]
        byte_ends = words.ends[span_ends - 1]
        cleaned_bytes = words.data[
            ~arrays.interval_mask(len(words.data), byte_starts, byte_ends)
        ]
        cleaned_offsets = (
            words.byte_offsets
            - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
        )
        return {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(
                arrays.lengths_to_offsets(span_ends - span_starts)[span_offsets]
            ),
            "spans": arrays.struct_lists(
                span_offsets, **words.character_spans(span_starts, span_ends)
            ),
            "text": arrays.binaries(cleaned_bytes, cleaned_offsets),
        }

    def _cut(self, words: Words) -> Segments:
        ngram_size = max(2 * self.window // 5, 1)
        return Segments.of(
            words.window_hashes(ngram_size).__getitem__,
            words.offsets,
            self.window,
            ngram_size,
        )


def _deduplicate_segments(segments: pa.RecordBatch) -> tuple[pa.RecordBatch, Columns]:
    """Split segments into first occurrences and later duplicates, each of which is a whole repeated passage."""
    text_ids = arrays.dense_ids(segments["text"])
    is_first = arrays.is_group_min(
        text_ids, segments["doc_id"].to_numpy(), segments["word_no"].to_numpy()
    )
    has_copies = (
        np.bincount(
            text_ids, 1 + segments["has_copies"].to_numpy(zero_copy_only=False)
        )[text_ids]
        > 1
    )
    segments = segments.set_column(
        segments.column_names.index("has_copies"), "has_copies", has_copies
    )
    duplicates = segments.filter(~is_first)
    return segments.filter(is_first), duplicates.append_column(
        "is_first", pa.repeat(False, len(duplicates))
    )


def _places(passages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return passages["start"].to_numpy(), passages["windows"].to_numpy()


def _merge_adjacent_passages(
    passages: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent passages, except those repeated within the block, which may also occur separately."""
    recurs_in_block = passages["recurs_in_block"].to_numpy(zero_copy_only=False)
    (starts, windows), unmerged = _places(passages.filter(~recurs_in_block)), _places(
        passages.filter(recurs_in_block)
    )
    starts, ends = arrays.find_true_runs(
        arrays.interval_mask(offsets[-1], starts, starts + windows), offsets
    )
    return np.append(starts, unmerged[0]), np.append(ends - starts, unmerged[1])


def _find_occurrences(
    word_ids: np.ndarray, offsets: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of every match of the given passages that lies within a single document."""
    text = _encode_as_symbols(
        word_ids,
        np.flatnonzero(np.bincount(word_ids[arrays.concat_ranges(starts, sizes)])),
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start, end in zip(
        (3 * starts).tolist(), (3 * (starts + sizes)).tolist(), strict=True
    ):
        automaton.add_word(text[start:end])
    automaton.make_automaton()
    last_word_indices, sizes = (
        np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64)
        .reshape(-1, 2)
        .T
        // 3
    )
    starts = last_word_indices - sizes + 1
    in_same_document = arrays.find_row_indices(
        offsets, starts
    ) == arrays.find_row_indices(offsets, last_word_indices)
    return starts[in_same_document], sizes[in_same_document]


def _encode_as_symbols(word_ids: np.ndarray, vocabulary: np.ndarray) -> str:
    """Encode each word as three symbols. All out-of-vocabulary words share one encoding.

    A trie node's edges are searched linearly, so the alphabet must be small. Each of the three positions uses
    its own symbol range, so that no match can begin inside a word.
    """
    codes = np.zeros(word_ids.max() + 1, np.int64)
    codes[vocabulary] = np.arange(1, len(vocabulary) + 1)
    base = int(np.cbrt(len(vocabulary))) + 2
    digits = np.stack(np.unravel_index(codes, (base,) * 3), axis=1)
    symbols = (digits + 1 + base * np.arange(3)).astype("<u2")
    return symbols.take(word_ids, axis=0).tobytes().decode("utf-16-le")
