"""Tests that token files store exactly the tokenizer's ids, in order, and support random access."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from rosterforge.llm import addressable_codes, arrays, word_encoder
from rosterforge.llm.queries import WORD_BPE_FILE, tokenizer_file


@pytest.mark.parametrize("widths", [(10, 3, 3, 15), (8, 8, 8, 8), (1,) * 31, (31,)])
@pytest.mark.parametrize("count", [0, 1, 512, 5_000])
def test_codes_round_trip_with_sequential_and_random_access(widths, count):
    rng = np.random.default_rng(count)
    values = rng.integers(2 ** rng.integers(32, size=count))
    positions = rng.permutation(count)
    levels = addressable_codes.encode(values, widths)
    assert np.array_equal(addressable_codes.decode(levels), values)
    assert np.array_equal(
        addressable_codes.values_at(levels, positions), values[positions]
    )


@pytest.mark.parametrize("value", [-1, 256])
def test_rejects_out_of_range_value(value):
    with pytest.raises(ValueError, match="8 bits"):
        addressable_codes.encode(np.array([value]), (4, 4))


@pytest.mark.parametrize("ignores_case", [True, False])
def test_cached_stems_match_tokenizer_across_case_and_punctuation(ignores_case):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_BPE_FILE)))
    if not ignores_case:
        tokenizer.normalizer = normalizers.NFC()
    parts = [
        "the",
        "The",
        "THE",
        "É",
        "ßÿ",
        "W",
        "\u030a",
        "'s",
        "'S",
        "7",
        *".,!?-$_<]\\",
        *" \n" * 4,
    ]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = Random(0)
    encoder = word_encoder.WordEncoder(tokenizer.to_str())
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert arrays.lists(*encoder.encode(pa.array(texts))).to_pylist() == expected
