"""Sort suffixes by comparing hashes instead of bytes.

Polynomial prefix hashes test two substrings for equality in constant time. A binary search over lengths then
finds the longest common extension (LCE) of two suffixes, and the next byte determines their order. A
bottom-up merge sort vectorizes the comparisons of each level, and its result is verified against the bytes.
"""

from collections.abc import Callable

import numpy as np

from rosterforge.llm import arrays

# Returns the LCE length in bytes for each pair of start positions, capped at the corresponding limit.
Extension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Suffixes:
    """Suffixes of `data` that begin at `starts` and are truncated to `lengths`. `base` must be odd."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = arrays.GOLDEN_RATIO_64,
    ):
        self._data = np.append(data, np.uint8(0))
        self._starts = starts
        self._lengths = lengths
        self._eight_bytes = arrays.sliding_uint64_view(data)
        self._powers = np.cumprod(np.broadcast_to(np.uint64(base), len(data) + 1))
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.multiply(self._powers[:-1], data, out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)

    def ranks(self, buckets: np.ndarray) -> np.ndarray:
        """Return each suffix's dense rank, ordered by bucket (a 64-bit hash) and then by content.

        Equal ranks guarantee equal bytes. If a hash collision corrupts the result, the sort is retried with
        exact byte comparisons.
        """
        bucket_order, offsets = arrays.group_hashes(buckets)
        for lce_fn in (self._hashed_extension, self._true_extension):
            order, representatives = self._merge_sort(
                bucket_order, np.diff(offsets), lce_fn
            )
            adjacent = np.flatnonzero(buckets[order[1:]] == buckets[order[:-1]])
            duplicates = np.flatnonzero(
                representatives != np.arange(len(representatives))
            )
            left = np.append(order[adjacent], duplicates)
            right = np.append(order[adjacent + 1], representatives[duplicates])
            signs = self._compare(left, right, self._true_extension)
            if (signs[: len(adjacent)] < 0).all() and not signs[len(adjacent) :].any():
                break
        ranks = np.empty_like(representatives)
        ranks[order] = np.arange(len(order))
        return ranks[representatives]

    def _merge_sort(
        self, suffixes: np.ndarray, bucket_sizes: np.ndarray, lce_fn: Extension
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort each bucket and return the distinct suffixes in order, plus every suffix's representative.

        Duplicates are dropped during merging, so each repeat of a string costs about one comparison.
        """
        representatives = np.arange(len(suffixes))
        sorted_parts = []
        bucket_ids = arrays.lengths_to_row_indices(bucket_sizes)
        run_ids = arrays.concat_ranges(0, bucket_sizes)
        width = 1
        while len(suffixes):
            is_sorted = bucket_sizes[bucket_ids] <= width
            sorted_parts.append(np.stack([bucket_ids[is_sorted], suffixes[is_sorted]]))
            suffixes = suffixes[~is_sorted]
            bucket_ids = bucket_ids[~is_sorted]
            run_ids = run_ids[~is_sorted]
            bounds = np.flatnonzero(
                arrays.boundary_mask(bucket_ids) | arrays.boundary_mask(run_ids)
            )
            right_indices = np.flatnonzero(run_ids & 1)
            right_runs = arrays.lengths_to_row_indices(np.diff(bounds))[right_indices]
            positions, is_equal = self._search(
                suffixes,
                right_indices,
                bounds[right_runs - 1],
                bounds[right_runs],
                lce_fn,
            )
            representatives[suffixes[right_indices[is_equal]]] = suffixes[
                positions[is_equal]
            ]
            merged = np.flatnonzero(~run_ids & 1)
            merged = np.insert(
                merged,
                np.searchsorted(merged, positions[~is_equal]),
                right_indices[~is_equal],
            )
            suffixes = suffixes[merged]
            bucket_ids = bucket_ids[merged]
            run_ids = run_ids[merged] // 2
            width = 2 * width
        while not np.array_equal(
            resolved := representatives[representatives], representatives
        ):
            representatives = resolved
        bucket_ids, suffixes = np.hstack([np.zeros((2, 0), np.int64), *sorted_parts])
        return suffixes[np.argsort(bucket_ids, kind="stable")], representatives

    def _search(
        self,
        suffixes: np.ndarray,
        targets: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        lce_fn: Extension,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search each target's sorted run `[low, high)`. Return insertion points and a match mask."""
        is_equal = np.zeros(len(targets), bool)
        active = np.arange(len(targets))
        while len(active):
            middle = (low[active] + high[active]) // 2
            signs = self._compare(suffixes[middle], suffixes[targets[active]], lce_fn)
            is_equal[active] = signs == 0
            low[active] = np.where(signs > 0, low[active], middle + (signs < 0))
            high[active] = np.where(signs < 0, high[active], middle)
            active = active[low[active] < high[active]]
        return low, is_equal

    def _compare(
        self, left: np.ndarray, right: np.ndarray, lce_fn: Extension
    ) -> np.ndarray:
        """Compare each pair of suffixes lexicographically, returning -1, 0 or 1."""
        a, b = self._starts[left], self._starts[right]
        limits = np.minimum(self._lengths[left], self._lengths[right])
        lce = lce_fn(a, b, limits)
        byte_diff = self._data[a + lce].astype(np.int64) - self._data[b + lce]
        return np.sign(
            np.where(
                lce == limits, self._lengths[left] - self._lengths[right], byte_diff
            )
        )

    def _hashed_extension(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Binary search the LCE by hash. Try the full length first, as most suffixes in a bucket are equal."""
        low, high = np.zeros_like(limits), limits.copy()
        active, lengths = np.arange(len(limits)), limits
        while len(active):
            is_match = self._hashes_agree(a[active], b[active], lengths)
            low[active[is_match]] = lengths[is_match]
            high[active[~is_match]] = lengths[~is_match] - 1
            active = active[low[active] < high[active]]
            lengths = (low[active] + high[active] + 1) // 2
        return low

    def _hashes_agree(
        self, a: np.ndarray, b: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compare substring hashes, cross-multiplying by the base powers to avoid a division modulo 2^64."""
        prefixes, powers = self._prefixes, self._powers
        left = prefixes[a + lengths] - prefixes[a]
        right = prefixes[b + lengths] - prefixes[b]
        return left * powers[b] == right * powers[a]

    def _true_extension(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        lce = limits.copy()
        active = np.arange(len(limits))
        offset = 0
        while len(active := active[lce[active] > offset]):
            diff_bits = (
                self._eight_bytes[a[active] + offset]
                ^ self._eight_bytes[b[active] + offset]
            )
            mismatches = np.flatnonzero(diff_bits)
            first_diff_byte = (
                diff_bits[mismatches].view(np.uint8).reshape(-1, 8) != 0
            ).argmax(axis=1)
            lce[active[mismatches]] = np.minimum(
                limits[active[mismatches]], offset + first_diff_byte
            )
            offset += 8
        return lce
