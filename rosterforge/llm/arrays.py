"""NumPy utilities for ragged arrays, stored as flat values plus `offsets` marking the start of each row."""

import numpy as np
import pyarrow as pa

# Odd multipliers from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets. The last offset is the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of every element, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each flat position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the intervals, which may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, split at row boundaries."""
    is_boundary = boundary_mask(mask)
    is_boundary[offsets] = True
    return (
        np.flatnonzero(mask & is_boundary[:-1]),
        np.flatnonzero(mask & is_boundary[1:]) + 1,
    )


def is_group_min(group_ids: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Flag the minimum of each group by `sort_keys`, including ties. Group ids must be dense."""
    candidates = np.arange(len(group_ids))
    for values in sort_keys:
        group_min = np.full(len(group_ids), np.iinfo(np.int64).max)
        np.minimum.at(group_min, group_ids[candidates], values[candidates])
        candidates = candidates[values[candidates] == group_min[group_ids[candidates]]]
    return np.bincount(candidates, minlength=len(group_ids)) > 0


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of 64-bit hashes and the offsets of each group of equal hashes in that order.

    Sorting values is several times faster than argsort, so each index is packed into its hash's low bits.
    That leaves an almost sorted array, which a stable sort finishes in one pass.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    return order, np.flatnonzero(boundary_mask(sorted_hashes))


def boundary_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start, at each change of value, and one past the end."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte, so that one gather reads eight bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's elements into one Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array of structs with the given fields."""
    return lists(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), offsets
    )


def dense_ids(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values as consecutive ids from 0, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy()


def dense_row_ids(matrix: np.ndarray) -> np.ndarray:
    """Return `dense_ids` for the rows of a matrix."""
    return dense_ids(
        binaries(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    )


class HashIndex:
    """An open-addressing hash table over distinct 64-bit keys, with vectorized linear probing."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._bits = max(10, (3 * len(keys)).bit_length())
        self._slots = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            has_collision = self._slots[slots] != pending
            pending = pending[has_collision]
            slots = (slots[has_collision] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the indexed array, or -1 if it is missing."""
        slots = self._first_slots(keys)
        indices = self._slots[slots]
        probing = np.flatnonzero(indices >= 0)
        while len(probing := probing[self._keys[indices[probing]] != keys[probing]]):
            slots[probing] = (slots[probing] + 1) % len(self._slots)
            indices[probing] = self._slots[slots[probing]]
            probing = probing[indices[probing] >= 0]
        return indices

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_RATIO_64 >> 64 - self._bits).view(np.int64)
