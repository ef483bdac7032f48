"""Tests for the built-in reports against Python and SQL reference implementations."""

import zlib

import duckdb
import pyarrow as pa
import pytest

from rosterforge.errors import ConfigError
from rosterforge.llm import queries, sql


def test_unset_tokenizer_dir_raises_config_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigError, match="TOKENIZER_DIR"):
        queries.tokenizer_file("any.json")
