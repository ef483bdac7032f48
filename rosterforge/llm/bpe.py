"""Byte-level BPE encoding and decoding using a rank file in the tiktoken format.

Each task pre-tokenizes its texts into pieces and encodes every distinct piece once. Pieces are bucketed by
length into the rows of padded matrices, and in each round every row merges its leftmost lowest-rank pair.
"""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.llm import arrays
from rosterforge.llm.batches import Columns, add_columns, text_or_empty

# The published pre-tokenization pattern of GPT-2 and related models. Each piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel used both as row padding and as the rank of a pair that cannot merge.
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Maximum piece length per bucket. Merge cost is quadratic in the width, so longer pieces use a heap.
_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 1024)


class ByteBpe:
    """A byte-level BPE tokenizer in which a token's id is also its rank. Lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_id.get(rank, b"") for rank in range(max(by_id) + 1)], pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = arrays.HashIndex(_pair_keys(left, right))
        self._merged = np.append(merged, np.int32(_NO_MERGE_RANK))

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Read a local file with one token per line: its bytes in base64, a space and its rank."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        split = pa.array(
            [*map(self._pattern.findall, texts.to_pylist())],
            pa.list_(pa.large_string()),
        )
        pieces = split.values.cast(pa.large_binary()).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return arrays.lists(
            encoded.values, encoded.offsets.take(split.offsets).to_numpy()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        data, token_offsets = arrays.flat_bytes(self._tokens.take(valid_ids))
        return arrays.binaries(data, token_offsets[offsets])

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. With at most one id per byte, ids are written at its byte offsets, then compacted."""
        data, offsets = arrays.flat_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), _NO_MERGE_RANK, np.int32)
        # Pieces already in the vocabulary need no merging.
        ids[starts] = pc.index_in(pieces, self._tokens).fill_null(_NO_MERGE_RANK)
        buckets = np.where(
            ids[starts] == _NO_MERGE_RANK, np.searchsorted(_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            positions = arrays.concat_ranges(starts[rows], lengths[rows])
            is_filled = np.arange(width + 1) < lengths[rows, None]
            matrix = np.full(is_filled.shape, _NO_MERGE_RANK, np.int32)
            matrix[is_filled] = self._byte_ids[data[positions]]
            ids[positions] = self._merge_rows(matrix)[is_filled]
        for row in np.flatnonzero(buckets == len(_WIDTHS)):
            merged = self._merge_long_piece(pieces[row].as_py())
            ids[starts[row] : starts[row] + len(merged)] = merged
        return arrays.lists(
            ids[ids != _NO_MERGE_RANK],
            arrays.lengths_to_offsets(ids != _NO_MERGE_RANK)[offsets],
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to each row. The last column is padding and wraps around as column 0's left neighbour."""
        result = np.full_like(ids, _NO_MERGE_RANK)
        rows = np.arange(len(ids))
        ranks = self._rank(ids.ravel(), np.roll(ids, -1, axis=1).ravel()).reshape(
            ids.shape
        )
        while len(rows):
            row_idx = np.arange(len(rows))
            col_idx = ranks.argmin(axis=1)
            merged = ranks[row_idx, col_idx]
            can_merge = merged != _NO_MERGE_RANK
            result[rows[~can_merge], : ids.shape[1]] = ids[~can_merge]

            keep_mask = np.repeat(can_merge[:, None], ids.shape[1], axis=1)
            rows = rows[can_merge]
            row_idx = row_idx[can_merge]
            col_idx = col_idx[can_merge]
            merged = merged[can_merge]
            ids[row_idx, col_idx], keep_mask[row_idx, col_idx + 1] = merged, False
            ranks[row_idx, col_idx - 1] = self._rank(ids[row_idx, col_idx - 1], merged)
            ranks[row_idx, col_idx] = self._rank(merged, ids[row_idx, col_idx + 2])
            new_shape = (len(rows), ids.shape[1] - 1)
            ids = ids[keep_mask].reshape(new_shape)
            ranks = ranks[keep_mask].reshape(new_shape)
        return result

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.find(_pair_keys(left, right))]

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Apply the same merge rule using a heap, for the rare piece that exceeds the widest bucket."""
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = []

        def push_pair(middle: int) -> None:
            if middle in start_by_end and middle in end_by_start:
                start = start_by_end[middle]
                end = end_by_start[middle]
                if piece[start:end] in self._ranks:
                    heapq.heappush(
                        heap, (self._ranks[piece[start:end]], start, middle, end)
                    )

        for middle in range(1, len(piece)):
            push_pair(middle)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if start_by_end.get(middle) == start and end_by_start.get(middle) == end:
                end_by_start[start], start_by_end[end] = end_by_start.pop(
                    middle
                ), start_by_end.pop(middle)
                push_pair(start)
                push_pair(end)
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]


def encode_texts(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add or replace `token_ids` with the encoding of `text`, without special tokens.

    Null or empty text yields an empty list, and invalid UTF-8 is read as U+FFFD. Each row is encoded
    independently and without truncation, and its other columns are passed through.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> Columns:
        return {"token_ids": broadcast_tokenizer.value.encode(texts)}

    return add_columns(
        documents, F.make_valid_utf8(text_or_empty()), encode, "token_ids array<int>"
    )


def decode_ids(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add or replace `decoded` with the bytes of `token_ids`. Null lists and null or unknown ids yield no bytes."""
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(ids: pa.Array) -> Columns:
        return {"decoded": broadcast_tokenizer.value.decode(ids)}

    return add_columns(encoded_df, F.col("token_ids"), decode, "decoded binary")


def encode_and_decode(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Combine `encode_texts` and `decode_ids`, using one Python worker per task instead of two."""
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(texts: pa.Array) -> Columns:
        ids = broadcast_tokenizer.value.encode(texts)
        return {"token_ids": ids, "decoded": broadcast_tokenizer.value.decode(ids)}

    schema = "token_ids array<int>, decoded binary"
    return add_columns(
        documents, F.make_valid_utf8(text_or_empty()), round_trip, schema
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << 32 | right.astype(np.uint64)
