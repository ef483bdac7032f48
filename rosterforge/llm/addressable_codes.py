"""Directly addressable codes (Brisaboa et al., 2013): variable-length integers with random access.

The first level stores the low bits of every value. Each subsequent level stores the next bits of only the
values that need them. A continuation bitmap marks the chunks that continue into the next level. A chunk's
rank (the number of set bits before it) is its value's index in that level, and a rank directory provides it
in constant time. Any value can therefore be read without decoding the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_WORD_BITS = 64
# Number of bitmap words covered by each cumulative count in the rank directory.
_WORDS_PER_RANK = 8


@dataclass(frozen=True)
class Level:
    """A level of `count` chunks of `width` bits. Arrays hold 64-bit words and need only support `take` and `[:]`."""

    width: int
    count: int
    chunks: np.ndarray
    goes_on: np.ndarray
    ranks: np.ndarray


def encode(values: np.ndarray, widths: Sequence[int]) -> list[Level]:
    """Encode values into one level per width. The widths must sum to at least the largest value's bit length."""
    max_value = (1 << sum(widths)) - 1
    if values.min(initial=0) < 0 or values.max(initial=0) > max_value:
        raise ValueError(f"A value is negative or has more than {sum(widths)} bits")
    levels = []
    remaining = values.astype(np.min_scalar_type(max_value))
    for width in widths:
        mask = (1 << width) - 1
        has_next = remaining > mask
        bitmap = _pad_to_matrix(
            np.packbits(has_next, bitorder="little"), 8 * _WORDS_PER_RANK
        ).view(np.uint64)
        popcounts = np.bitwise_count(bitmap).sum(axis=1, dtype=np.uint64)
        chunks = _pack_chunks(remaining & mask, width)
        levels.append(
            Level(
                width,
                len(remaining),
                chunks,
                bitmap.ravel(),
                np.cumsum(popcounts) - popcounts,
            )
        )
        remaining = np.compress(has_next, remaining) >> width
    return levels


def values_at(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode the values at the given positions, reading only a few words per level for each."""
    values = np.zeros(len(positions), np.uint64)
    pending_indices = np.arange(len(positions))
    shift = 0
    positions = positions.astype(np.int64)
    for level in levels:
        word_index, slot = np.divmod(positions, _WORD_BITS // level.width)
        chunks = (
            level.chunks.take(word_index) >> _chunk_bit_offsets(level.width)[slot]
            & (1 << level.width) - 1
        )
        values[pending_indices] |= chunks << shift

        block, bit_offset = np.divmod(positions, _WORD_BITS * _WORDS_PER_RANK)
        words = level.goes_on.take(
            block[:, None] * _WORDS_PER_RANK + np.arange(_WORDS_PER_RANK)
        )
        rank_in_block = _prefix_popcount(words, bit_offset)
        has_next = _prefix_popcount(words, bit_offset + 1) > rank_in_block
        positions = (
            level.ranks.take(block[has_next]) + rank_in_block[has_next]
        ).astype(np.int64)
        pending_indices = pending_indices[has_next]
        shift = shift + level.width
    return values


def decode(levels: Sequence[Level]) -> np.ndarray:
    """Decode all values in order, without using the rank directory."""
    high_bits = np.zeros(0, np.uint64)
    for level in reversed(levels):
        values = (level.chunks[:][:, None] >> _chunk_bit_offsets(level.width)).ravel()[
            : level.count
        ]
        values &= (1 << level.width) - 1
        has_next = np.unpackbits(
            level.goes_on[:].view(np.uint8), bitorder="little"
        ).view(bool)
        values[np.flatnonzero(has_next)] |= high_bits << level.width
        high_bits = values
    return high_bits


def _chunk_bit_offsets(width: int) -> np.ndarray:
    """Return the bit offset of each chunk within a word. Chunks never cross word boundaries."""
    return np.arange(0, _WORD_BITS - width + 1, width, dtype=np.uint64)


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    shifts = _chunk_bit_offsets(width)
    words = np.zeros(-(-len(chunks) // len(shifts)), np.uint64)
    for slot, shift in enumerate(shifts):
        slot_chunks = chunks[slot :: len(shifts)]
        words[: len(slot_chunks)] |= slot_chunks << shift
    return words


def _pad_to_matrix(values: np.ndarray, num_columns: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % num_columns)).reshape(-1, num_columns)


def _prefix_popcount(words: np.ndarray, prefix_lengths: np.ndarray) -> np.ndarray:
    """Count the set bits in the first `prefix_lengths[i]` bits of each row `i`."""
    word_prefix_lengths = (
        (prefix_lengths[:, None] - _WORD_BITS * np.arange(words.shape[1]))
        .clip(0, _WORD_BITS)
        .astype(np.uint64)
    )
    return np.bitwise_count(
        words ^ words >> word_prefix_lengths << word_prefix_lengths
    ).sum(axis=1, dtype=np.uint64)
