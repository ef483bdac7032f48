"""Tests for feed configuration defined in code, YAML files and tables."""

import re
from datetime import UTC, datetime

import pytest

from rosterforge.config import FeedSpec, Run
from rosterforge.errors import ConfigError
from rosterforge.sources import tables
from rosterforge.sources.feed_files import config_from_yaml
from tests.support import CODES, CONFIG, write_files

FEED_YAML = """
source_vendor: acme
source_file: acme_*.jsonl
plan_type: medical
provider: Acme Health
file_format: jsonl
dob_fields: {year: y, month: m, day: d}
column_mapping:
  no: subscriber_id_raw
  name.first: first_name_raw
internal_fields: [notes]
relationship_codes: {01: employee, SP: spouse}
"""


def test_yaml_values_are_parsed_as_strings(tmp_path):
    config = config_from_yaml(
        write_files(tmp_path, {"acme.yaml": FEED_YAML, "notes.txt": "not read"})
    )
    (feed,) = config.feeds
    assert feed.columns == {"subscriber_id_raw": "no", "first_name_raw": "name.first"}
    assert (feed.dob_fields, feed.dob_format) == (("y", "m", "d"), "%Y-%m-%d")
    assert feed.internal_fields == ("notes",)
    assert config.relationship_codes == {"acme": {"01": "employee", "sp": "spouse"}}


@pytest.mark.parametrize(
    "codes", ["acme: {sp: dependent}", "relationship_mappings: {acme: {sp: dependent}}"]
)
def test_shared_rules_override_feed_rules(tmp_path, codes):
    shared = f"date_formats: {{acme: '%Y-%d-%m'}}\nfallback_fields: {{zip: postcode}}\n{codes}"
    config = config_from_yaml(
        write_files(tmp_path, {"acme.yaml": FEED_YAML, "shared.yml": shared})
    )
    assert config.dob_formats == {"acme": "%Y-%d-%m"}
    assert config.relationship_codes == {"acme": {"01": "employee", "sp": "dependent"}}
    assert config.fallbacks == {"zip": ("postcode",)}


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ({}, "No feed"),
        ({"a.yaml": FEED_YAML, "b.yaml": FEED_YAML}, "twice"),
        ({"a.yaml": FEED_YAML.replace("provider:", "carrier:")}, "lacks provider"),
        (
            {"a.yaml": FEED_YAML.replace("first_name_raw", "first_name")},
            "unknown columns: first_name",
        ),
        (
            {"a.yaml": FEED_YAML.replace("first_name_raw", "subscriber_id_raw")},
            "two fields onto one column",
        ),
    ],
)
def test_rejects_invalid_yaml_config(tmp_path, files, complaint):
    with pytest.raises(ConfigError, match=complaint):
        config_from_yaml(write_files(tmp_path, files))


def test_vendor_code_overrides_common_code():
    merged = CONFIG.with_common_codes({"SELF": "employee", "s": "employee"})
    assert merged.relationship_codes["comma"] == CODES | {"self": "employee"}


def test_with_feed_replaces_existing_vendor_feed():
    feed = FeedSpec("comma", "dental", "Comma Smiles")
    updated = CONFIG.with_feed(feed, {"X": "spouse"})
    assert (len(updated.feeds), updated.feed("comma")) == (len(CONFIG.feeds), feed)
    assert updated.relationship_codes["comma"] == {"x": "spouse"}


def test_rejects_config_over_row_limit(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CONFIG_ROWS", 10)
    with pytest.raises(ConfigError, match="more than 10 rows"):
        tables.InputTables(spark, sample_dir).config.vendors()


def test_run_id_encodes_start_time():
    assert Run.named("20250102T060000Z_0a1b2c3d").started_at == datetime(
        2025, 1, 2, 6, tzinfo=UTC
    )
    first, second = Run.named(), Run.named()
    assert re.fullmatch(r"\d{8}T\d{6}Z_[0-9a-f]{8}", first.id) and first.id != second.id
    assert first.started_at <= Run.named("by hand").started_at
