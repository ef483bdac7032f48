"""Generate small adversarial input tables full of edge-case values and key collisions.

All data, including the corrupt files and malformed text, is synthetic. Values are sampled from lists
in which entries are repeated to increase their weight.
"""

import csv
import hashlib
import io
import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from rosterforge.sources.tables import TABLE_SCHEMAS
from tests.support import NOON, landed, read_table, write_tables
from tests.workbooks import make_sheet, make_workbook

_RUNS = ["007", "7", "2024/11 a=b", "20241202T060005Z_08b347c4", "é%41[x]"]
_CONFIGURED_VENDORS = [
    "medical_provider_a",
    "medical_provider_c",
    "dental_provider",
    "vision_provider",
]
_VENDORS = _CONFIGURED_VENDORS + ["no spec:*", "no 'formats'"]
_BLANKS = [None, "", " ", "\t\xa0"]
_ODD_FIRST_NAMES = [" ADA", "A-da", "Straße", "STRASSE", "李", "None None", "?|"]
_VALUES = {
    "group_id_raw": ["G1", " g1\n", "G2", 'G"3,'] + _BLANKS,
    "subscriber_id_raw": [f"S{n}" for n in range(40)]
    + ["000"] * 30
    + ["S1 "]
    + _BLANKS,
    "person_id_raw": [f"P{n}" for n in range(150)] + ["UNKNOWN"] * 60 + _BLANKS * 10,
    "dependent_seq_raw": ["0", "01", "x", "9" * 30, None],
    "ssn_hash_raw": ["P1", "0000"] + [None] * 30 + [""],
    "first_name_raw": ["Ada", "Bo"] * 12 + _ODD_FIRST_NAMES + _BLANKS,
    "last_name_raw": ["Quill"] * 24
    + ["O'ﬁn", "Ofin", "Иванов", "x" * 3000, "Ada", 'a"b,\r\nc\\', None, ""],
    "address_line1": ["1 Elm St", "1 ELM ST.", "2 Oak\r\nUnit 9", "東"] + _BLANKS,
    "city": ["Ash", "ASH", "Birch", None],
    "state": ["QA", "qb", None, ""],
    "zip": ["02134", "2134", "02134-1111", None],
    "plan_type": ["medical", "medical", "medical", "dental", "vision", "Vision", ""],
    "provider": ["One", "One", "One", ""],
    "plan_id": ["A", "A", "B", None, "", ' "q",\n'],
    "plan_tier": ["B", "B", None],
    "is_active_raw": ["Y", "ELIG", "true", "1", " term\t", "maybe", None, ""],
    "extra_payload": [
        None,
        "{}",
        "[1]",
        "{",
        '{"contact pref":null}',
        json.dumps({"contact pref": " é"}),
        '{"contact pref":"a"}}',
    ],
}
_CODES = {
    "medical_provider_a": ["EMP", "sps", "\tDep"],
    "dental_provider": ["Employee", "Spouse", "Dependent"],
}
_DAYS = [date(1980, 1, 2)] * 6 + [
    date(1980, 2, 1),
    date(2007, 1, 1),
    date(2007, 1, 2),
    date(2008, 2, 29),
]
_EXTREME_DAYS = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(2025, 1, 1),
    date(2030, 1, 1),
    date(9999, 12, 31),
]
_BAD_DATES = [
    "02/30/1990",
    "0000-01-01",
    "1990-01-05 00:00",
    "٢٠٠٠-01-01",
    "29-Feb-1500",
    "1/5/90",
] + _BLANKS
_PAYLOADS = [
    '{"name":{"first":"Ada","last":null},"dob_year":1980,"dob_month":1,"dob_day":"123"}',
    ' { "name" : {"first":"B\\/o"}, "employer":{"id":7}, "address":{"postal_code":"1","geo":{"x":1}} } ',
    json.dumps(
        {
            "name": '{"first":"Ada"}',
            "Name": {"first": "Ada"},
            "zip": "9",
            "tags": [],
            "plan": {},
        }
    ),
    '{"first_nm":"Ada","fname":"","FirstName":null,"postal_code":"02134","employer_no":"G1","dob_year":"1"}',
    json.dumps({"name": {"first": "李"}, "eligibility": False}),
    "{}",
    "[]",
    "null",
    '"text"',
    "",
    '{"name":{"first":"Ada"',
    '{"name":{"first":"Ada"}} {}',
]
_DELIMITERS = {
    "medical_provider_a": ",",
    "medical_provider_b": "|",
    "medical_provider_d": ";",
}
# Unmapped source fields, each with the column that supplies its values.
_UNMAPPED = {
    "zip": "zip",
    "plan_type": "plan_id",
    "née.😀 x": "city",
    "ﬁ": "state",
    "forename": "city",
}


def write_hostile_tables(folder: Path, config_folder: str) -> str:
    """Write the adversarial tables to `folder`, extending the feed configuration in `config_folder`."""
    rng = Random(7)
    config = _build_config_tables(config_folder)
    records = _generate_records(rng)
    files = _generate_valid_files(rng, config["column_mappings"])
    files += _generate_edge_case_files(files)
    return write_tables(
        folder,
        **config,
        landed_files=files,
        expected_files=_generate_expected_files(rng, files),
        raw_staging=rng.sample(records, len(records))
        + records[:40]
        + records[:1] * 300,
        raw_staging_payload=_generate_payloads(rng, records),
        manifest_entries=_generate_manifest_entries(rng, files),
        match_reviews=_generate_reviews(rng, records),
    )


def _build_config_tables(folder: str) -> dict[str, list[dict]]:
    specs = read_table(folder, "feed_specs")
    for spec in specs:
        spec["delimiter"] = {"txt": "", "csv": ";"}.get(spec["file_format"])
        spec["internal_fields"] = (
            None if spec["file_format"] == "txt" else [None, "zip", "zip"]
        )
    specs.append(
        {"source_vendor": "no 'formats'", "plan_type": "medical", "provider": ""}
    )
    mappings = [
        ("medical_provider_a", "ﬁ", "provider"),
        ("medical_provider_c", "address.geo.x", "ssn_hash_raw"),
    ]
    codes = [
        ("no spec:*", "e", "employee"),
        ("no 'formats'", "s", "spouse"),
        ("medical_provider_a", "self", "spouse"),
        ("medical_provider_a", "X", "employee"),
        ("vision_provider", "x", "Ex-Partner"),
        ("dental_provider", "child", "OTHER"),
    ]
    return {
        "feed_specs": specs,
        "column_mappings": _extend_table(folder, "column_mappings", mappings),
        "relationship_codes": _extend_table(folder, "relationship_codes", codes),
    }


def _extend_table(folder: str, name: str, rows: list[tuple]) -> list[dict]:
    return read_table(folder, name) + [
        dict(zip(TABLE_SCHEMAS[name].names, row, strict=True)) for row in rows
    ]


def _generate_records(rng: Random) -> list[dict]:
    records = []
    for row_number in range(1, 1501):
        vendor = rng.choice(_VENDORS)
        lineage = {
            "load_run_id": rng.choice(
                _RUNS[:3] if vendor == "dental_provider" else _RUNS[1:]
            ),
            "source_vendor": vendor,
            "source_file": rng.choice(["a", "a.b", "B/é 1"]),
            "source_row": row_number,
            "ingested_at": NOON
            + timedelta(minutes=rng.choice([0, 59.9999, 60, -100_000])),
            "record_hash_raw": rng.choice(["h1", "H1", "h2", ""]),
        }
        content = (
            rng.choice(records)
            if row_number % 4 == 0
            else _generate_field_values(rng, vendor)
        )
        records.append(content | lineage)
    return records


def _generate_field_values(rng: Random, vendor: str) -> dict:
    dob = rng.choice(_DAYS * 3 + _EXTREME_DAYS)
    dob_by_vendor = {
        "medical_provider_a": f"{dob.month}/{dob.day:02}/{dob.year:04}",
        "vision_provider": f" {dob.day}-{dob:%b}-{dob.year:04}\n".upper(),
    }
    choices_by_column = _VALUES | {
        "dob_raw": [dob_by_vendor.get(vendor, dob.isoformat())] * 60
        + list(dob_by_vendor.values())
        + _BAD_DATES,
        "relationship_raw": _CODES.get(vendor, ["E", "S", "D"]) * 8
        + [" SELF", "child", "X", None],
    }
    return {name: rng.choice(choices) for name, choices in choices_by_column.items()}


def _generate_payloads(rng: Random, records: list[dict]) -> list[dict]:
    orphans = [
        record | {"load_run_id": "zz", "source_row": -record["source_row"]}
        for record in records[:20]
    ]
    payloads = []
    for record in records[::2] + orphans:
        delay = timedelta(seconds=rng.choice([0, 3600, -3600, 3600.000001]))
        payload_fields = {
            "ingested_at": record["ingested_at"] + delay,
            "record_hash_raw": rng.choice(
                [record["record_hash_raw"]] * 2 + ["h3", None]
            ),
            "raw_payload_json": rng.choice(_PAYLOADS),
        }
        payloads.append(record | payload_fields)
    return payloads


def _generate_manifest_entries(rng: Random, files: list[dict]) -> list[dict]:
    return [
        {
            "load_run_id": run_id,
            "source_vendor": vendor,
            "source_file": file_name,
            "relative_path": "input/a",
            "size_bytes": 0,
            "modified_time_utc": "",
            "sha256": hashlib.sha256(rng.choice(files[::3])["content"]).hexdigest(),
            "row_count_read": rng.choice([0, *range(15, 30)]),
            "status": rng.choice(["success"] * 3 + ["failed", "Success"]),
        }
        for run_id in _RUNS
        for vendor in _VENDORS
        for file_name in ("a", "a.b")
    ]


def _generate_reviews(rng: Random, records: list[dict]) -> list[dict]:
    reviews = []
    for review_id in range(-5, 300):
        left = rng.choice(records)
        right = rng.choice(records)
        review = {
            "review_id": review_id,
            "queued_at": NOON,
            "load_run_id": left["load_run_id"],
        }
        for side, record in (("left", left), ("right", right)):
            review |= {
                f"{side}_{part}": record[f"source_{part}"]
                for part in ("vendor", "file", "row")
            }
        reviews.append(review | {"same_person": rng.choice([True, False, None])})
    return reviews


def _generate_expected_files(rng: Random, files: list[dict]) -> list[dict]:
    deadlines = [None, NOON, NOON - timedelta(seconds=1.9)]
    expected = [file | {"due_at": rng.choice(deadlines)} for file in files[:-1]]
    expected[0]["source_vendor"] = "vision_provider"
    return expected + [
        landed("never came.csv", b"", _VENDORS[0]),
        landed("other.csv", b"", "absent vendor"),
    ]


def _generate_valid_files(rng: Random, mappings: list[dict]) -> list[dict]:
    files = []
    for index, vendor in enumerate([*_DELIMITERS, "dental_provider"] * 3):
        rows = _table(rng, vendor, mappings)
        if vendor in _DELIMITERS:
            content = _encode_delimited(rows, _DELIMITERS[vendor], variant=index)
        else:
            content = make_workbook(
                {"cover": make_sheet(["x"]), "eligibility": make_sheet(*rows)}
            )
        file_name = f"2024-12-2{index % 10}/{vendor} {index}_2024023{index % 2}.dat"
        files.append(landed(file_name, content, vendor))
    return files


def _table(rng: Random, vendor: str, mappings: list[dict]) -> list[list[str]]:
    """Generate a table with a shuffled header missing one field, including duplicate, ragged and blank rows."""
    columns = {
        m["source_column"]: m["canonical_column"]
        for m in mappings
        if m["source_vendor"] == vendor
    }
    columns |= _UNMAPPED
    header = rng.sample(sorted(columns), len(columns) - 1)
    records = [_generate_field_values(rng, vendor) for _ in range(60)]
    rows = [[record[columns[name]] or "" for name in header] for record in records]
    return [
        header,
        *rows,
        header,
        rows[0],
        rows[1][:3],
        [*rows[2], "surplus"],
        [" "],
        [""],
    ]


def _encode_delimited(rows: list[list[str]], delimiter: str, variant: int) -> bytes:
    quoting, line_end = (
        (csv.QUOTE_ALL, "\n") if variant % 3 else (csv.QUOTE_MINIMAL, "\r\n\r\n")
    )
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=delimiter, quoting=quoting, lineterminator=line_end
    ).writerows(rows)
    text = buffer.getvalue().rstrip("\r\n") if variant % 2 else buffer.getvalue()
    return text.encode("utf-8-sig" if variant < 4 else "utf-8")


def _generate_edge_case_files(valid_files: list[dict]) -> list[dict]:
    reserialized_payload = json.dumps(json.loads(_PAYLOADS[1]), sort_keys=True)
    lines = [*_PAYLOADS, reserialized_payload, "\xa0", '{"zip":"9"}', '{"zip":9}']
    lines += [
        json.dumps({"emp_id": emp_id})
        for emp_id in (10**39, 10**39 + 1, str(10**39), -(10**25))
    ]
    return [
        landed(
            "lines_20240229_00000101.jsonl", "\r\n".join(lines), "medical_provider_c"
        ),
        landed(
            "same 20241230174500.jsonl", "\n".join(lines) + "\n", "medical_provider_c"
        ),
        landed("only malformed.jsonl", "[\n", "medical_provider_c"),
        landed("blank.jsonl", " \n\t\r\n", "medical_provider_c"),
        landed("latin.jsonl", b'{"a":"\xe9"}', "medical_provider_c"),
        landed("like json.csv", "zip\n9", "vision_provider"),
        landed("header only.csv", "\nzip\n", "vision_provider"),
        landed("mark only.csv", b"\xef\xbb\xbf", "vision_provider"),
        landed("surrogate.csv", b"zip\n\xed\xa0\x80", "vision_provider"),
        landed("empty.csv", b"", "vision_provider"),
        landed("empty.xlsx", b"", "dental_provider"),
        landed("cut.xlsx", valid_files[3]["content"][:900], "dental_provider"),
        landed("formatless.csv", "zip\n9", "no 'formats'"),
        landed("sent again.txt", valid_files[1]["content"], "medical_provider_b"),
        landed("unasked.csv", valid_files[4]["content"], "medical_provider_a"),
    ]
