"""Tests for the vendor file queries against a pure-Python reference implementation."""

import json
import re
from collections import defaultdict
from functools import cache

import pytest

from rosterforge.queries import defaults, files, sql, streams
from rosterforge.schemas import POSITION_COLUMNS
from rosterforge.sources.tables import InputTables
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_table,
    run_sql,
    write_tables,
)


class ExpectedData:
    """Expected results for a data directory, computed by parsing its files in pure Python."""

    def __init__(self, spark, data_dir):
        self.data_dir = data_dir
        self.config = InputTables(spark, data_dir).config
        self.landed = read_table(data_dir, "landed_files")
        self.listed = read_table(data_dir, "expected_files")
        self.delivered = brute_force.filter_expected_files(self.landed, self.listed)
        self.all_records = brute_force.read_files(self.landed, self.config)
        self.records = brute_force.read_files(self.delivered, self.config)
        self.bronze = [record.bronze() for record in self.records]
        self.manifest = [
            brute_force.build_manifest_entry(entry, self.landed, self.config)
            for entry in self.listed
        ]

    def by_sql(self, query_name, work_dir, config=None, files=None) -> list[dict]:
        """Run the named SQL query with the delivery's bronze rows in place of the stored raw table."""
        config, files = config or self.config, files or self.delivered
        write_tables(
            work_dir,
            raw_staging=[
                record.bronze() for record in brute_force.read_files(files, config)
            ],
            feed_specs=[vars(feed) for feed in config.feeds],
            relationship_codes=[
                {"source_vendor": vendor, "code": code, "relationship": relationship}
                for vendor, codes in config.relationship_codes.items()
                for code, relationship in codes.items()
            ],
        )
        return run_sql(work_dir, sql.build_statement(query_name)).to_pylist()


get_expected_data = cache(ExpectedData)


@pytest.fixture
def expected(spark, data_dir) -> ExpectedData:
    return get_expected_data(spark, data_dir)


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def normalize_rows(rows, records) -> list[dict]:
    """Replace hashes with record content keys, asserting a 1:1 mapping, and canonicalize `extra_payload`."""
    content_keys = {
        (record.file["source_file"], record.row): record.sameness for record in records
    }
    rows = collect_dicts(rows)
    hash_key_pairs = {
        (row["record_hash_raw"], content_keys[row["source_file"], row["source_row"]])
        for row in rows
    }
    assert (
        len(hash_key_pairs)
        == len(dict(hash_key_pairs))
        == len({key for _, key in hash_key_pairs})
    )
    for row in rows:
        assert re.fullmatch("[0-9a-f]{64}", row["record_hash_raw"])
        row["record_hash_raw"] = content_keys[row["source_file"], row["source_row"]]
        if row.get("extra_payload"):
            row["extra_payload"] = json.dumps(
                json.loads(row["extra_payload"]), sort_keys=True
            )
    return rows


@pytest.mark.parametrize(
    ("query", "vendor"),
    [
        (files.scan_csv, defaults.CSV_VENDOR),
        (files.scan_delimited, defaults.DELIMITED_VENDOR),
        (files.scan_xlsx, defaults.WORKBOOK_VENDOR),
        (files.scan_jsonl, defaults.JSON_VENDOR),
    ],
)
def test_scans(spark, data_dir, expected, query, vendor):
    rows = [
        {"source_file": record.file["source_file"], "source_row": record.row}
        | ({} if record.line is None else {"malformed": record.payload is None})
        | {
            name.lower().replace(".", "_"): record.scanned(name)
            for name in defaults.DECLARED_FIELDS[vendor]
        }
        for record in expected.all_records
        if record.feed.source_vendor == vendor
    ]
    assert_same_rows(query(spark, data_dir), rows)


@pytest.mark.parametrize(
    ("query", "formats"),
    [
        (files.count_delimited_rows, ("csv", "txt")),
        (files.count_jsonl_rows, ("jsonl",)),
        (files.count_xlsx_rows, ("xlsx",)),
    ],
)
def test_row_counts(spark, data_dir, expected, query, formats):
    rows = []
    for file in expected.landed:
        if file["source_vendor"] in expected.config.vendors(*formats):
            failure, records = brute_force.read_file(
                file, expected.config.feed(file["source_vendor"])
            )
            rows.append(
                file
                | {
                    "row_count_read": len(records),
                    "is_readable": failure != "unreadable",
                }
            )
    assert_same_rows(
        query(spark, data_dir),
        select_columns(rows, *POSITION_COLUMNS[:2], "row_count_read", "is_readable"),
    )


def test_number_source_rows(spark, data_dir, expected):
    rows = collect_dicts(files.number_source_rows(spark, data_dir))
    assert_same_rows(
        select_columns(rows, *POSITION_COLUMNS),
        [record.position for record in expected.all_records],
    )
    lines = [
        record.position | {"text": record.line}
        for record in expected.all_records
        if record.line
    ]
    assert_same_rows(
        [row for row in rows if row["source_vendor"] == defaults.JSON_VENDOR], lines
    )


@pytest.mark.parametrize(
    ("query", "run_fields"),
    [
        (files.build_manifest, {}),
        (
            files.write_manifest,
            {"ingested_at_utc": "2025-01-02T06:00:00+00:00", "input_dir": "input"},
        ),
    ],
)
def test_manifest(spark, data_dir, expected, query, run_fields):
    entries = collect_dicts(query(spark, data_dir))
    for entry in entries:
        error = entry.pop("error")
        assert (error is None) == (entry["status"] == "success")
        assert ("Missing expected input file" in (error or "")) == (
            entry["failure"] == "missing"
        )
    assert_same_rows(entries, [entry | run_fields for entry in expected.manifest])


def compute_schema_drift(expected: ExpectedData) -> list[dict]:
    rows = []
    for file in expected.landed:
        feed = expected.config.feed(file["source_vendor"])
        if records := [
            record.fields for record in brute_force.read_file(file, feed)[1]
        ]:
            observed_fields = set().union(*records)
            rows += [
                {
                    "source_vendor": file["source_vendor"],
                    "source_file": file["source_file"],
                    "field_name": field,
                    "drift": "added" if field in observed_fields else "dropped",
                    "is_mapped": field in feed.columns.values(),
                    "filled_records": sum(
                        record.get(field) is not None for record in records
                    ),
                }
                for field in observed_fields
                ^ {*feed.used_fields, *feed.internal_fields}
            ]
    return rows


def test_schema_drift_report(spark, data_dir, expected):
    assert_same_rows(
        files.schema_drift_report(spark, data_dir), compute_schema_drift(expected)
    )


def test_suggest_renamed_fields(spark, data_dir, expected):
    added = defaultdict(dict)
    dropped = defaultdict(dict)
    for row in compute_schema_drift(expected):
        if row["drift"] == "added" or row["is_mapped"]:
            target = added if row["drift"] == "added" else dropped
            target[row["source_vendor"], row["field_name"]][row["source_file"]] = row[
                "filled_records"
            ]
    rows = [
        (
            vendor,
            mapped_field,
            new_field,
            len(added_by_file),
            sum(added_by_file.values()),
        )
        for (vendor, new_field), added_by_file in added.items()
        for (_, mapped_field), dropped_by_file in dropped.items()
        if added_by_file.keys() <= dropped_by_file.keys()
    ]
    assert sorted(files.suggest_renamed_fields(spark, data_dir).collect()) == sorted(
        rows
    )


def test_stream_ingests_every_file_with_its_modification_time(
    spark, data_dir, expected
):
    rows = [
        record.bronze() | {"ingested_at": record.file["modified_at"]}
        for record in expected.all_records
    ]
    assert_same_rows(
        normalize_rows(
            streams.stream_ingest_files(spark, data_dir), expected.all_records
        ),
        rows,
    )


def test_stream_builds_members_from_all_landed_files(
    spark, data_dir, expected, tmp_path
):
    members = expected.by_sql("unify_members", tmp_path, files=expected.landed)
    assert_same_rows(streams.stream_files_to_members(spark, data_dir), members)
