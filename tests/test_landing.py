"""Tests for reading landing folders and splitting large files across tasks. All test files are synthetic."""

import csv
import gzip
import hashlib
import io
import json
from dataclasses import replace
from random import Random

import pytest

from rosterforge.config import FeedConfig
from rosterforge.operators.manifest import build_manifest, count_file_rows
from rosterforge.schemas import EXPECTED_FILES
from rosterforge.sources import blocks
from rosterforge.sources.landing import read_delivery
from rosterforge.sources.scans import scan_folder
from rosterforge.sources.tables import InputTables
from tests.support import (
    CONFIG,
    RUN,
    make_csv,
    make_df,
    landed,
    read_table,
    values,
    write_files,
)
from tests.workbooks import make_sheet, make_workbook


def collect_manifest(delivery, *columns: str, config: FeedConfig = CONFIG) -> list:
    row_counts_df = count_file_rows(delivery.blocks(config))
    manifest_df = build_manifest(
        delivery.expected, row_counts_df, config, RUN, delivery.input_dir
    )
    return values(manifest_df, *columns, by="source_file")


def read_and_compare_modes(
    spark, folder: str, config: FeedConfig, expected_df=None
) -> tuple[list, list]:
    """Assert that split and whole-file reads match; return (name, failure, row count) per file and all records."""
    results = []
    for whole_file_bytes in (0, 2**30):
        delivery = read_delivery(spark, folder, config, expected_df, whole_file_bytes)
        entries = collect_manifest(
            delivery, "source_file", "failure", "row_count_read", "*", config=config
        )
        records = values(
            delivery.records(config),
            "source_row",
            "fields",
            by=["source_file", "source_row"],
        )
        results.append((entries, records))
    assert results[0] == results[1]
    return [entry[:3] for entry in entries], records


def generate_edge_case_table(seed: int, delimiter: str) -> tuple[list[dict], str]:
    """Return random records made mostly of quotes, delimiters and line breaks, along with their CSV text."""
    rng, buffer = Random(seed), io.StringIO()
    tokens = ['"', '"', delimiter, "\n", "\r\n", "\n\n", "x", "é" * 40]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in "abc"]
        for _ in range(700)
    ]
    csv.writer(buffer, delimiter=delimiter).writerows([["a", "b", "c"], *rows])
    records = [
        {name: value or None for name, value in zip("abc", row, strict=True)}
        for row in rows
    ]
    return records, buffer.getvalue()


def test_discovers_files_by_feed_pattern(spark, tmp_path):
    files = {
        "2024 [new]/comma+1%20.csv": make_csv("Ada"),
        "comma_empty.csv": "",
        "notes.txt": "hello",
    }
    delivery = read_delivery(spark, write_files(tmp_path / "in {box}", files), CONFIG)
    assert collect_manifest(delivery, "relative_path", "source_vendor", "failure") == [
        ("in {box}/2024 [new]/comma+1%20.csv", "comma", None),
        ("in {box}/book*", "book", "missing"),
        ("in {box}/comma_empty.csv", "comma", "empty"),
        ("in {box}/json*", "json", "missing"),
        ("in {box}/notes.txt", "unknown", "unsupported"),
        ("in {box}/pipe*", "pipe", "missing"),
    ]


def test_scan_folder_resolves_columns_by_name_across_headers(spark, tmp_path):
    files = {
        "comma_1.csv": "a,b\n1,2",
        "comma_2.csv": "B,b\n3,4",
        "comma_3.csv": b"a\n\xff",
        "x.csv": "a\n6",
    }
    df = scan_folder(
        spark, write_files(tmp_path, files), CONFIG.feed("comma"), ["a", "b"]
    )
    assert sorted(df.collect()) == [
        ("comma_1.csv", 1, "1", "2"),
        ("comma_2.csv", 1, None, "4"),
    ]


def test_expected_file_list_overrides_pattern_discovery(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.dat": make_csv("Ada"), "comma.csv": make_csv("Bo")}
    )
    expected_df = make_df(
        spark,
        [landed("a.dat", b"", "comma"), landed("b.dat", b"", "comma")],
        EXPECTED_FILES,
    )
    delivery = read_delivery(spark, folder, CONFIG, expected_df)
    assert collect_manifest(delivery, "source_file", "failure") == [
        ("a.dat", None),
        ("b.dat", "missing"),
    ]


@pytest.mark.parametrize("folder", ["", "absent"])
def test_empty_or_missing_folder_reports_all_feeds_missing(spark, tmp_path, folder):
    errors = collect_manifest(
        read_delivery(spark, str(tmp_path / folder), CONFIG), "error"
    )
    assert len(errors) == len(CONFIG.feeds)
    assert all("Missing expected input file" in error for error in errors)


def test_small_files_round_trip_edge_case_values(spark, tmp_path):
    records, text = generate_edge_case_table(0, ",")
    delivery = read_delivery(spark, write_files(tmp_path, {"comma.csv": text}), CONFIG)
    assert values(delivery.records(CONFIG), "fields") == records


@pytest.mark.parametrize("split_bytes", [1_500, 20_000])
def test_split_reads_of_large_files_preserve_records(
    spark, set_conf, tmp_path, split_bytes
):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    comma_records, comma_text = generate_edge_case_table(split_bytes, ",")
    pipe_records, pipe_text = generate_edge_case_table(split_bytes + 1, "|")
    json_records = [{"a": f'"{n}'} for n in range(600)]
    files = {
        "book.xlsx": make_workbook({"members": make_sheet(["a"], ["cell"])}),
        "comma.csv": comma_text.encode("utf-8-sig"),
        "json.jsonl": "\n \n".join(map(json.dumps, json_records)).encode(),
        "pipe.txt": f"\n\r\n{pipe_text}".removesuffix("\r\n").encode(),
    }
    folder = write_files(tmp_path / "é [1]+50%25", files)
    delivery = read_delivery(spark, folder, CONFIG, whole_file_bytes=100)
    assert delivery.by_uri.count() == 4

    expected_by_file = ([{"a": "cell"}], comma_records, json_records, pipe_records)
    actual = values(
        delivery.records(CONFIG),
        "source_row",
        "fields",
        by=["source_file", "source_row"],
    )
    assert actual == [
        row for records in expected_by_file for row in enumerate(records, 1)
    ]
    digests = [hashlib.sha256(content).hexdigest() for content in files.values()]
    assert values(delivery.fingerprints(), "sha256", by="source_file") == digests


def test_read_modes_match_on_corrupt_files(spark, set_conf, tmp_path):
    set_conf({"spark.sql.files.maxPartitionBytes": 500})
    valid_csv = make_csv(*["Ada"] * 100).encode()
    files = {
        "comma_1.csv": valid_csv + b"\xff\n",
        "comma_2.csv": valid_csv + b'"open\n"",""\n' + valid_csv,
        "comma_3.csv.gz": gzip.compress(valid_csv),
        "comma_4.csv.gz": valid_csv,
        "json.jsonl": '{"a": "1"}'.encode("utf-8-sig"),
    }
    entries, records = read_and_compare_modes(
        spark, write_files(tmp_path, files), CONFIG.only("csv", "jsonl")
    )
    outcomes = [entry[1:] for entry in entries]
    assert outcomes == [
        ("unreadable", 0),
        (None, 203),
        ("unreadable", 0),
        (None, 100),
        (None, 1),
    ]
    assert records[-1] == (1, {"a": "1"})


@pytest.mark.parametrize("has_header", [True, False])
def test_read_modes_match_on_malformed_quoting(spark, set_conf, tmp_path, has_header):
    set_conf({"spark.sql.files.maxPartitionBytes": 16})
    rng = Random(has_header)
    tokens = ['"', '""', ",", "\n", "\n", "\r\n", "\r", "x", "yy"]
    files = {
        f"comma_{n}.csv": "".join(rng.choices(tokens, k=rng.randrange(60)))
        for n in range(150)
    }
    config = FeedConfig((replace(CONFIG.feed("comma"), has_header=has_header),))
    assert read_and_compare_modes(spark, write_files(tmp_path, files), config)[1]


def test_read_modes_match_on_adversarial_files(spark, set_conf, hostile_dir, tmp_path):
    set_conf({"spark.sql.files.maxPartitionBytes": 700})
    tables = InputTables(spark, hostile_dir)
    files = {
        file["source_file"]: file["content"]
        for file in read_table(hostile_dir, "landed_files")
    }
    assert read_and_compare_modes(
        spark, write_files(tmp_path, files), tables.config, tables.delivery.expected
    )[1]


def test_loads_files_that_spark_treats_as_hidden(spark, tmp_path):
    files = dict.fromkeys([".c.csv", "_a.csv", "_batch/.deep/b.csv"], make_csv("Ada"))
    expected_df = make_df(
        spark, [landed(name, b"", "comma") for name in files], EXPECTED_FILES
    )
    entries, _ = read_and_compare_modes(
        spark, write_files(tmp_path, files), CONFIG, expected_df
    )
    assert entries == [(name, None, 1) for name in files]


def test_counts_and_reads_all_rows_of_headerless_file(spark, tmp_path):
    config = FeedConfig((replace(CONFIG.feed("comma"), has_header=False),))
    entries, records = read_and_compare_modes(
        spark, write_files(tmp_path, {"comma.csv": "\nS1,Ada\nS2\n"}), config
    )
    assert entries == [("comma.csv", None, 2)]
    assert records == [(1, {"1": "S1", "2": "Ada"}), (2, {"1": "S2", "2": None})]


def test_large_workbook_is_streamed_and_fails_atomically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(blocks, "_HELD_SHEET_ROWS", 10)
    sheet = make_sheet(["n"], *([str(n)] for n in range(1, 1_201)))
    files = {
        "book_1.xlsx": make_workbook({"members": sheet}),
        "book_2.xlsx": make_workbook({"members": f"{sheet}<row"}),
    }
    entries, records = read_and_compare_modes(
        spark, write_files(tmp_path, files), CONFIG.only("xlsx")
    )
    assert entries == [("book_1.xlsx", None, 1_200), ("book_2.xlsx", "unreadable", 0)]
    assert records == [(n, {"n": str(n)}) for n in range(1, 1_201)]
