"""Encode texts with a `tokenizers` model, caching the token ids of each distinct word where possible."""

import re
import string
from collections.abc import Iterable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rosterforge.llm import arrays
from rosterforge.llm.words import Words

# About 50 bytes per entry. Frequent words appear early, so the hit rate stays high once the cache is full.
_MAX_CACHED_WORDS = 600_000
_INPUTS_PER_CALL = 100
# A plain word is a stem of these letters plus optional trailing ASCII punctuation, excluding apostrophes.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "")
_PROBE_TEXT = f"It's 12 o'clock,\tÉVA said:\n\n-- (twice)\v 3.5\f%\r\n{_LETTERS}{_PUNCTUATION} no; why?! The end. ."


class WordEncoder:
    """Caching encoder that returns exactly the tokenizer's ids, adding no special tokens, truncation or padding.

    If a tokenizer drops whitespace and uses an end-of-word suffix, a text's ids are its words' ids concatenated.
    If a probe text shows otherwise, the encoder falls back to tokenizing full texts, which is several times slower.
    Each word's ids are packed into one binary value of 32-bit integers, which Arrow gathers faster than a list.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = _pack_token_ids([])
        # Sorted hashes of the cached words, and each word's index in the cache.
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._goes_by_word = bool(
            suffix and tokenizer.normalizer and tokenizer.pre_tokenizer
        )
        if self._goes_by_word:
            self._plain = _FastPathEncoder(tokenizer)
            self._goes_by_word = self._by_word(
                pa.array([_PROBE_TEXT])
            ) == _tokenize_texts(tokenizer, [_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        encoded = (
            self._by_word(texts)
            if self._goes_by_word
            else _tokenize_texts(self._tokenizer, texts.to_pylist())
        )
        data, offsets = arrays.flat_bytes(encoded)
        return data.view(np.int32), offsets // 4

    def _by_word(self, texts: pa.Array) -> pa.Array:
        if not len(texts):
            return _pack_token_ids([])
        words = Words(texts)
        distinct = words.strings.dictionary_encode()
        encoded = self._encode_words(distinct.dictionary.cast(pa.binary())).take(
            distinct.indices
        )
        data, offsets = arrays.flat_bytes(encoded)
        return arrays.binaries(data, offsets[words.offsets])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        hashes = Words(words).hashes
        order = arrays.group_hashes(hashes)[0]
        slots = np.searchsorted(self._hashes, hashes[order])
        is_cached = slots < len(self._hashes)
        is_match = pc.equal(
            self._words.take(self._places[slots[is_cached]]),
            words.take(order[is_cached]),
        )
        is_cached[is_cached] = is_match.to_numpy(zero_copy_only=False)

        cached_ids = self._ids.take(self._places[slots[is_cached]])
        miss_indices = order[~is_cached]
        new_words = words.take(miss_indices)
        new_ids = self._encode_new_words(new_words.cast(pa.string()))
        if len(self._words) < _MAX_CACHED_WORDS:
            self._remember(new_words, hashes[miss_indices], new_ids)
        return _interleave([cached_ids, new_ids], [order[is_cached], miss_indices])

    def _remember(
        self, words: pa.Array, sorted_hashes: np.ndarray, ids: pa.Array
    ) -> None:
        slots = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes = np.insert(self._hashes, slots, sorted_hashes)
        self._places = np.insert(
            self._places, slots, len(self._words) + np.arange(len(words))
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, ids])

    def _encode_new_words(self, words: pa.Array) -> pa.Array:
        """Encode cache misses. `Word,` is encoded as `word ,`, whose parts are usually cached already."""
        stem_indices, variant_indices, fallback_indices = self._plain.sort_out(words)
        parts = (
            self._plain.encode_stems(words.take(stem_indices)),
            self._by_word(self._plain.respell(words.take(variant_indices))),
            _tokenize_texts(self._tokenizer, words.take(fallback_indices).to_pylist()),
        )
        return _interleave(parts, [stem_indices, variant_indices, fallback_indices])


class _FastPathEncoder:
    """Encodes stems directly with the tokenizer's model, bypassing the normalizer and pre-tokenizer.

    The library spends most of its time tracking offsets in those two steps. For a stem, they give the same
    result when applied to each character separately, so a translation table can replace them.
    """

    def __init__(self, tokenizer: Tokenizer):
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._model = tokenizer.model
        self._ignores_case = normalize("A") == normalize("a")
        self._spelling = {
            ord(char): "".join(part for part, _ in pre_tokenize(normalize(char)))
            for char in _LETTERS
        }
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._may_hide_added_token = any(
            not token.lstrip(_LETTERS).lstrip(_PUNCTUATION) for token in added_tokens
        )

    def sort_out(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of bare stems, of plain words that `respell` changes, and of all other words."""

        def matches(pattern: str) -> np.ndarray:
            is_match = pc.match_substring_regex(words, f"^{pattern}$").to_numpy(
                zero_copy_only=False
            )
            return is_match & (not self._may_hide_added_token)

        is_stem = matches(f"[{_LETTERS.lower() if self._ignores_case else _LETTERS}]+")
        is_plain = matches(f"[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*")
        return (
            np.flatnonzero(is_stem),
            np.flatnonzero(is_plain & ~is_stem),
            np.flatnonzero(~is_plain),
        )

    def respell(self, words: pa.Array) -> pa.Array:
        """Normalize each plain word to its bare stem, followed by a space and its trailing punctuation."""
        stems = pc.utf8_rtrim(
            pc.utf8_lower(words) if self._ignores_case else words, _PUNCTUATION
        )
        return pc.binary_join_element_wise(stems, pc.utf8_ltrim(words, _LETTERS), " ")

    def encode_stems(self, stems: pa.Array) -> pa.Array:
        """Return the packed token ids of each bare stem."""
        normalized = " ".join(stems.to_pylist()).translate(self._spelling).split()
        return _pack_token_ids(
            [token.id for token in tokens]
            for tokens in map(self._model.tokenize, normalized)
        )


def _tokenize_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.Array:
    return _pack_token_ids(
        encoding.ids
        for batch in batched(texts, _INPUTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    )


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    flat_ids, offsets = [], [0]
    for token_ids in id_lists:
        flat_ids += token_ids
        offsets.append(len(flat_ids))
    return arrays.binaries(np.array(flat_ids, np.int32), np.array(offsets, np.int64))


def _interleave(
    parts: Sequence[pa.Array], target_indices: Sequence[np.ndarray]
) -> pa.Array:
    """Merge `parts` into one array, placing each element at its target index."""
    source_indices = np.empty(sum(map(len, parts)), np.int64)
    source_indices[np.concatenate(target_indices)] = np.arange(len(source_indices))
    return pa.concat_arrays(parts).take(source_indices)
