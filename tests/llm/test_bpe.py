"""Tests that byte-level BPE matches tiktoken's ids and decodes back to the original bytes."""

from functools import cache
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterforge.llm.bpe import ByteBpe
from rosterforge.llm.queries import BYTE_BPE_FILE, tokenizer_file
from tests.llm import brute_force


@cache
def vocabularies():
    return ByteBpe.from_file(tokenizer_file(BYTE_BPE_FILE)), brute_force.byte_bpe()


def assert_same_ids(bpe, reference, texts: list[str]) -> None:
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert bpe.decode(ids).to_pylist() == [text.encode() for text in texts]


ASSIGNED_CHARACTERS = st.characters(codec="utf-8", max_codepoint=0x7FF)
EDGE_CASE_STRINGS = st.sampled_from(
    [" ", "  ", "\n", "\t", "\x1c", " ", "　", "'s", "'LL", "12", "中文", "😀"]
)


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.lists(ASSIGNED_CHARACTERS | EDGE_CASE_STRINGS, max_size=40).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_ids_match_tiktoken_for_arbitrary_text(texts):
    assert_same_ids(*vocabularies(), texts)


def test_encodes_pieces_up_to_and_beyond_max_matrix_width():
    rng = Random(0)
    lengths = [*range(1, 70), 256, 257, 1_024, 1_025, 20_000]
    texts = [
        text
        for n in lengths
        for text in ("".join(rng.choices("acgté", k=n)), "=" * n, " " * n)
    ]
    assert_same_ids(*vocabularies(), texts)


@pytest.mark.parametrize("seed", range(3))
def test_merges_leftmost_first_with_random_ranks(seed):
    rng = Random(seed)
    multibyte_tokens = [
        bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=size)) for size in [*range(1, 200), 1_500]]
    assert_same_ids(ByteBpe(ranks), brute_force.byte_bpe(ranks), texts)
