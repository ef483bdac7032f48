"""Tests for reading the four file formats and mapping them to bronze. All input files are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rosterforge.config import FeedConfig
from rosterforge.operators.bronze import stage_records
from rosterforge.operators.manifest import build_manifest, count_file_rows
from rosterforge.sources.scans import scan_feed
from rosterforge.sources.workbook import read_sheet
from tests.support import (
    CONFIG,
    RUN,
    make_csv,
    make_delivery,
    landed,
    partition_sizes,
    values,
)
from tests.workbooks import make_sheet, make_sheet_row, make_workbook


def fields(spark, *files: dict, config=CONFIG) -> list[dict | None]:
    return values(
        make_delivery(spark, *files).records(config),
        "fields",
        by=["source_file", "source_row"],
    )


def staged(spark, *files: dict, config=CONFIG):
    return stage_records(make_delivery(spark, *files).records(config), config, RUN)


def test_delimited_reader_preserves_raw_values(spark):
    lines = [
        "a,b",
        "",
        "02134,NA",
        '"x,\r\n""y""", z\\',
        ',""',
        "short",
        "1,2,surplus",
        "a,b",
    ]
    assert fields(
        spark, landed("comma.csv", "\r\n".join(lines).encode("utf-8-sig"))
    ) == [
        {"a": "02134", "b": "NA"},
        {"a": 'x,\r\n"y"', "b": " z\\"},
        {"a": None, "b": None},
        {"a": "short", "b": None},
        {"a": "1", "b": "2"},
        {"a": "a", "b": "b"},
    ]


@pytest.mark.parametrize("delimiter", ["|", "\t", ".", "\\", "~|~", "¦"])
def test_delimiters_are_matched_literally(spark, delimiter):
    config = FeedConfig((replace(CONFIG.feed("pipe"), delimiter=delimiter),))
    content = 'a;b\n1,5;2\n"x;y";\n'.replace(";", delimiter)
    expected = [{"a": "1,5", "b": "2"}, {"a": f"x{delimiter}y", "b": None}]
    assert fields(spark, landed("pipe.txt", content), config=config) == expected


def test_unescaped_quote_does_not_merge_records(spark):
    actual = fields(spark, landed("comma.csv", "a,b\n5'9\" tall,1\n6'1\" tall,2\n"))
    assert actual == [{"a": "5'9\" tall", "b": "1"}, {"a": "6'1\" tall", "b": "2"}]


def test_long_values_are_not_truncated(spark):
    value = 'x"\n,' * 200_000
    escaped = value.replace('"', '""')
    unquoted = "y" * 500_000
    assert fields(spark, landed("comma.csv", f'a,b\n"{escaped}",{unquoted}')) == [
        {"a": value, "b": unquoted}
    ]


def test_rows_are_numbered_in_file_order_across_blocks_and_tasks(spark):
    content = "n\n" + "\n".join(map(str, range(1, 10_001)))
    records_df = make_delivery(spark, landed("comma.csv", content)).records(CONFIG)
    assert values(records_df, "source_row", "fields.n") == [
        (n, str(n)) for n in range(1, 10_001)
    ]
    assert max(partition_sizes(records_df)) <= 3_000


def test_nonblank_json_lines_produce_rows_even_when_malformed(spark):
    lines = [
        '{"sub": 7, "name": {"first": "", "last": null}, "dob_year": 1980, "dob_month": 5, "dob_day": "6"}',
        " \t",
        '{"sub": true, "name": "Ada Quill", "name.first": "not nested", "dob_year": 1980}',
        '{"sub": "cut',
    ]
    staged_df = staged(spark, landed("json.jsonl", "\r\n".join(lines)))
    assert values(
        staged_df, "subscriber_id_raw", "first_name_raw", "dob_raw", "raw_payload_json"
    ) == [
        ("7", "", "1980-05-06", lines[0]),
        ("true", None, None, lines[2]),
        (None, None, None, lines[3]),
    ]


def test_scan_feed_builds_dob_only_from_date_parts(spark):
    record = {"dob_raw": "1980-01-01", "dob_year": 1970}
    content = "\n".join(
        map(json.dumps, [record, record | {"dob_month": 2, "dob_day": 3}])
    )
    files_df = make_delivery(spark, landed("json.jsonl", content)).landed
    assert values(scan_feed(files_df, CONFIG.feed("json"), ["dob_raw"]), "dob_raw") == [
        None,
        "1970-02-03",
    ]


def test_large_json_integers_preserve_precision_and_type(spark):
    digits = "1234567890" * 4
    lines = [
        f'{{"sub":{digits}}}',
        f'{{ "sub" : {digits} }}',
        f'{{"sub":{digits[:-1]}1}}',
        f'{{"sub":"{digits}"}}',
        f'{{"note":"a \\" {digits}","x":0.{digits},"sub":-{digits * 30}}}',
        f"{{{digits}:1}}",
    ]
    staged_df = staged(spark, landed("json.jsonl", "\n".join(lines)))
    rows = values(staged_df, "subscriber_id_raw", "record_hash_raw", "extra_fields")
    subscriber_ids, hashes, extra_fields = zip(*rows, strict=True)
    assert subscriber_ids == (
        digits,
        digits,
        f"{digits[:-1]}1",
        digits,
        f"-{digits * 30}",
        None,
    )
    assert hashes[0] == hashes[1] and len(set(hashes)) == 5
    assert extra_fields[4]["note"] == f'a " {digits}' and extra_fields[5] is None


def test_column_mapping_prefers_mapped_field_then_same_name_then_fallback(spark):
    content = "first,first_name_raw,given,First,plan_type\na,b,c,d,x\n,b,c,d,\n,,c,d,\n,,,d,\n"
    config = CONFIG.with_fallbacks({"first_name_raw": ("given",)})
    staged_df = staged(spark, landed("comma.csv", content), config=config)
    assert values(staged_df, "first_name_raw") == ["a", "b", "c", None]
    assert set(values(staged_df, "plan_type")) == {"medical"}
    assert json.loads(values(staged_df, "extra_payload")[1]) == {
        "given": "c",
        "First": "d",
        "plan_type": None,
    }


def test_record_hash_ignores_field_order_dialect_and_whitespace_but_not_types(spark):
    staged_df = staged(
        spark,
        landed("comma.csv", "a,b\n1,\n"),
        landed(
            "json.jsonl",
            '{ "b" : null, "a":"1" }\n{"a":1,"b":null}\n{"a":"1","b":""}\n{"a":"1"}',
        ),
        landed("pipe.txt", 'b|a\r\n""|"1"\r\n'),
    )
    hashes = values(staged_df, "record_hash_raw", by=["source_file", "source_row"])
    assert hashes[0] == hashes[1] == hashes[5] and len(set(hashes)) == 4


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        ('<c t="s"><v>0</v></c>', " Ada "),
        ('<c t="s"><v>1</v></c>', "O'Neil"),
        ('<c t="inlineStr"><is><t>a_x000D_b</t></is></c>', "a\rb"),
        ('<c t="str"><f>A1&amp;B1</f><v>cached</v></c>', "cached"),
        ('<c t="b"><v>0</v></c>', "false"),
        ('<c t="e"><v>#N/A</v></c>', ""),
        ("<c><v>2134.0</v></c>", "2134"),
        ("<c><v>1.2E+11</v></c>", "120000000000"),
        ('<c s="1"><v>32878.75</v></c>', "1990-01-05"),
        ('<c s="2"><v>1</v></c>', "1900-01-01"),
        ('<c s="3"><v>32878</v></c>', "32878"),
        ('<c t="d"><v>1990-01-05T00:00:00</v></c>', "1990-01-05"),
    ],
)
def test_workbook_cells_are_read_as_strings(cell, expected):
    shared_strings = "<si><t> Ada </t></si><si><r><t>O'</t></r><r><t>Neil</t></r><rPh><t>hint</t></rPh></si>"
    content = make_workbook({"s": f'<row r="1">{cell}</row>'}, strings=shared_strings)
    assert list(read_sheet(content, "s")) == [[expected]]


def test_workbook_reader_supports_1904_date_system():
    content = make_workbook(
        {"s": '<row><c s="1"><v>31416</v></c></row>'},
        settings='<workbookPr date1904="1"/>',
    )
    assert list(read_sheet(content, "s")) == [["1990-01-05"]]


def test_workbook_header_is_always_row_one():
    assert list(read_sheet(make_workbook({"s": make_sheet_row(3, "a")}), "s")) == [
        [],
        ["a"],
    ]
    assert list(read_sheet(make_workbook({"s": make_sheet([" "], ["a"])}), "s")) == [
        [" "],
        ["a"],
    ]


def test_workbook_reader_handles_missing_cells_blank_rows_and_sheet_selection(spark):
    members_sheet = (
        make_sheet(["a", "b"], [" ", "\t"], ['x,"y"', "\n"])
        + '<row r="9"><c r="B9"><v>5</v></c></row>'
    )
    named_workbook = make_workbook(
        {"cover": make_sheet(["title"], ["text"]), "members": members_sheet}
    )
    fallback_workbook = make_workbook(
        {"cover": make_sheet(["title"], ["text"]), "Members": members_sheet}, active=1
    )
    expected = [{"a": 'x,"y"', "b": "\n"}, {"a": None, "b": "5"}]
    assert (
        fields(
            spark,
            landed("book_1.xlsx", named_workbook),
            landed("book_2.xlsx", fallback_workbook),
        )
        == expected * 2
    )


@pytest.mark.parametrize("require_non_empty", [True, False])
def test_invalid_files_are_marked_failed_in_manifest(spark, require_non_empty):
    delivery = make_delivery(
        spark,
        landed("book.xlsx", b"PK not a workbook"),
        landed("comma_empty.csv", "sub,first\n"),
        landed("comma_good.csv", make_csv("Ada", "Bo")),
        landed("comma_latin.csv", make_csv("José").encode("latin-1")),
        landed("stranger.csv", make_csv("Ada")),
        also_expected=(landed("pipe.txt", b""),),
    )
    row_counts_df = count_file_rows(delivery.blocks(CONFIG))
    manifest_df = build_manifest(
        delivery.expected, row_counts_df, CONFIG, RUN, "in", require_non_empty
    )
    assert values(
        manifest_df, "failure", "row_count_read", F.length("sha256"), by="source_file"
    ) == [
        ("unreadable", 0, 64),
        ("empty" if require_non_empty else None, 0, 64),
        (None, 2, 64),
        ("unreadable", 0, 64),
        ("missing", 0, 0),
        ("unsupported", 0, 64),
    ]
