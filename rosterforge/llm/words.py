"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterforge.llm import arrays

# Word character classes: anything but ASCII whitespace, or lowercase letters, digits and all non-ASCII.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _spelling(char_class: str, lower: bool) -> bytes:
    all_bytes = bytes(range(256))
    return re.sub(
        rf"(?s)(?!{char_class}).".encode(),
        b" ",
        all_bytes.lower() if lower else all_bytes,
    )


# Translation tables that map every delimiter byte to a space. The last two also lowercase A-Z.
CASE_SENSITIVE = _spelling(NON_SPACE, lower=False)
LOWER_CASE = _spelling(NON_SPACE, lower=True)
LETTERS_AND_DIGITS = _spelling(ALPHANUMERIC, lower=True)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    `offsets` and `counts` give each text's range of words; `starts` and `ends` give each word's byte range in `data`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = CASE_SENSITIVE):
        self.data, self.byte_offsets = arrays.flat_bytes(texts)
        self._spelled = np.frombuffer(
            self.data.tobytes().translate(translation_table), np.uint8
        )
        self.starts, self.ends = arrays.find_true_runs(
            self._spelled != ord(" "), self.byte_offsets
        )
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def strings(self) -> pa.Array:
        """The words as UTF-8 bytes, after applying the translation table."""
        word_bytes = self._spelled[self._spelled != ord(" ")]
        return arrays.binaries(
            word_bytes, arrays.lengths_to_offsets(self.ends - self.starts)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = arrays.mix64(
            self.prefixes(8) + lengths.view(np.uint64) * arrays.GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * arrays.concat_ranges(1, extra_chunks)
        chunks = self._pieces(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            arrays.mix64(arrays.mix64(chunks) + chunk_offsets.view(np.uint64)),
        )
        return hashes

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most eight) of each word as an integer."""
        return self._pieces(self.starts, np.minimum(self.ends - self.starts, size))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` words that fits within a single text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - length + 1, 0)
        )

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of `length` words starting at each word. Only valid at `window_starts` indices."""
        hashes = self.hashes + np.uint64(length)
        for shift in range(1, length):
            hashes *= arrays.GOLDEN_RATIO_64
            hashes[:-shift] += self.hashes[shift:]
        return arrays.mix64(hashes)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's start, size and hash. A text with 1 to `length` words is a single shingle."""
        sizes = np.minimum(self.counts, length)
        counts = np.where(sizes > 0, self.counts - sizes + 1, 0)
        starts = arrays.concat_ranges(self.offsets[:-1], counts)
        sizes = np.repeat(sizes, counts)
        hashes = self.window_hashes(length)[starts]
        for size in np.unique(sizes[sizes < length]).tolist():
            hashes[sizes == size] = self.window_hashes(size)[starts[sizes == size]]
        return starts, sizes, hashes

    def character_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert word ranges to `start` and exclusive `end` code point offsets within their text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_offsets = self.byte_offsets[arrays.find_row_indices(self.offsets, starts)]
        byte_positions = np.stack(
            [text_offsets, self.starts[starts], self.ends[ends - 1]]
        )
        text_start, start, end = byte_positions - np.searchsorted(
            continuations, byte_positions
        )
        return {"start": start - text_start, "end": end - text_start}

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        return arrays.sliding_uint64_view(self._spelled)

    def _pieces(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._eight_bytes[starts] & _LOW_BYTES[np.minimum(sizes, 8)]


def join_phrases(strings: pa.Array, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Join each range of `Words.strings` into a space-separated phrase."""
    word_lists = arrays.lists(
        strings.take(arrays.concat_ranges(starts, sizes)),
        arrays.lengths_to_offsets(sizes),
    )
    return pc.binary_join(word_lists, pa.scalar(b" ", strings.type))
