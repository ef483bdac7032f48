"""MinHash signatures and an inverted-index similarity join over the few documents in a single task.

Each document is indexed by the coordinate-value pairs of its signature. Any document that collides with it in
enough coordinates must appear in one of its shortest posting lists (the prefix), so only those are merged.
The longer lists are probed by binary search for the candidates that can still reach the threshold (Li, Lu and
Lu, ICDE 2008). The remaining candidates are verified against their full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa

from rosterforge.llm import arrays
from rosterforge.llm.batches import split_by_size
from rosterforge.llm.words import LOWER_CASE, Words

_SHINGLES_IN_CACHE = 1 << 15
_LISTS_PER_SKIP = 16


@dataclass(frozen=True)
class MinHash:
    """Links documents whose `shingle_words`-word shingle sets reach the Jaccard threshold `similarity`.

    `miss_rate` bounds the false negative rate: the probability that a pair exactly at the threshold collides
    in too few `coordinates`.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or self.shingle_words < 1
            or self.min_matches < 1
        ):
            raise ValueError(
                "The similarity must be at most 1, and high enough for the coordinates"
            )

    @cached_property
    def min_matches(self) -> int:
        """The match threshold: the most collisions that can be required without exceeding the miss rate."""
        n, p = self.coordinates, self.similarity
        binomial_pmf = [comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
        return int(np.searchsorted(np.cumsum(binomial_pmf), self.miss_rate, "right"))

    @property
    def prefix_length(self) -> int:
        """The number of coordinates guaranteed to include a collision if a pair meets the match threshold."""
        return self.coordinates - self.min_matches + 1

    def sign(self, shingle_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row of 64-bit coordinate-value hashes per shingle set. No set may be empty."""
        multipliers = (
            arrays.mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1
        )
        minima = np.empty((self.coordinates, len(offsets) - 1), np.uint64)
        for low, high in split_by_size(np.diff(offsets), _SHINGLES_IN_CACHE):
            hashes = shingle_hashes[offsets[low] : offsets[high]]
            starts = offsets[low:high] - offsets[low]
            for coordinate, multiplier in enumerate(multipliers):
                minima[coordinate, low:high] = np.minimum.reduceat(
                    hashes * multiplier, starts
                )
        return np.ascontiguousarray(arrays.mix64(minima.T + multipliers))

    def link(
        self, texts: pa.Array, groups: np.ndarray, candidate_counts: np.ndarray
    ) -> list[tuple[int, int]]:
        """Compare text `i` with the first `candidate_counts[i]` texts and return the edges between `groups`.

        Texts whose groups are already connected are skipped, so the result is a spanning forest rather than
        every similar pair.
        """
        words = Words(texts, LOWER_CASE)
        starts, sizes, hashes = words.shingles(self.shingle_words)
        offsets = np.searchsorted(starts, words.offsets)
        index = _InvertedIndex(self.sign(hashes, offsets))
        shingle_sets = _ShingleSets(words, starts, sizes, offsets)
        threshold = Fraction(self.similarity).limit_denominator()
        groups, edges = groups.copy(), []
        for text_id in np.flatnonzero(candidate_counts):
            candidates = index.matches(
                text_id,
                groups[: candidate_counts[text_id]] != groups[text_id],
                self.min_matches,
            )
            # Verify the best match first, since linking to it usually connects all the other candidates too.
            for batch in (candidates[:1], candidates[1:]):
                if len(batch := batch[groups[batch] != groups[text_id]]):
                    matched_groups = np.unique(
                        groups[
                            batch[shingle_sets.are_similar(text_id, batch, threshold)]
                        ]
                    )
                    edges += [(groups[text_id], group) for group in matched_groups]
                    groups[np.isin(groups, matched_groups)] = groups[text_id]
        return edges


class _InvertedIndex:
    """Posting lists stored in one sorted array, each posting encoded as `list_id * num_texts + text_id`."""

    def __init__(self, signatures: np.ndarray):
        self._texts = len(signatures)
        self._lists = (
            np.unique(signatures, return_inverse=True)[1].reshape(signatures.shape)
            * self._texts
        )
        postings = self._lists + np.arange(self._texts)[:, None]
        self._postings = np.append(np.sort(postings, axis=None), np.iinfo(np.int64).max)

    def matches(
        self, text_id: int, is_eligible: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return the eligible texts with at least `threshold` collisions with `text_id`, best match first.

        Only the first `len(is_eligible)` texts are considered.
        """
        list_keys = self._lists[text_id]
        starts, ends = np.searchsorted(
            self._postings, [list_keys, list_keys + len(is_eligible)]
        )
        prefix, remaining = np.split(
            np.argsort(ends - starts), [len(list_keys) - threshold + 1]
        )
        merged = (
            self._postings[
                arrays.concat_ranges(starts[prefix], (ends - starts)[prefix])
            ]
            % self._texts
        )
        collisions = np.bincount(merged, minlength=len(is_eligible)) * is_eligible
        candidates = np.flatnonzero(collisions)
        while len(candidates) and len(remaining):
            probes = list_keys[remaining[:_LISTS_PER_SKIP], None] + candidates
            remaining = remaining[_LISTS_PER_SKIP:]
            postings = self._postings[np.searchsorted(self._postings, probes)]
            collisions[candidates] += (postings == probes).sum(axis=0)
            candidates = candidates[
                collisions[candidates] + len(remaining) >= threshold
            ]
        return candidates[np.argsort(-collisions[candidates], kind="stable")]


class _ShingleSets:
    """The distinct shingles of each text, identified by their exact words rather than by hash."""

    def __init__(
        self, words: Words, starts: np.ndarray, sizes: np.ndarray, offsets: np.ndarray
    ):
        positions = np.arange(sizes.max())
        word_ids = arrays.dense_ids(words.strings).take(
            starts[:, None] + positions, mode="clip"
        )
        shingle_ids = arrays.dense_row_ids(
            np.where(positions < sizes[:, None], word_ids, -1)
        )
        composite_keys = np.sort(
            arrays.lengths_to_row_indices(np.diff(offsets)) * len(shingle_ids)
            + shingle_ids
        )
        text_ids, self._members = np.divmod(
            composite_keys[np.diff(composite_keys, prepend=-1) > 0], len(shingle_ids)
        )
        self._sizes = np.bincount(text_ids)
        self._offsets = arrays.lengths_to_offsets(self._sizes)
        self._is_own = np.zeros(len(shingle_ids), bool)

    def are_similar(
        self, text_id: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of candidates that meet the Jaccard threshold with `text_id`, in exact arithmetic."""
        query_shingles = self._members[
            self._offsets[text_id] : self._offsets[text_id + 1]
        ]
        sizes = self._sizes[candidates]
        self._is_own[query_shingles] = True
        is_shared = self._is_own[
            self._members[arrays.concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._is_own[query_shingles] = False
        num_shared = np.add.reduceat(
            is_shared, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return num_shared * threshold.denominator >= threshold.numerator * (
            len(query_shingles) + sizes - num_shared
        )
