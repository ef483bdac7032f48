"""Record-at-a-time reference implementation of the file jobs, using standard library parsers."""

import csv
import hashlib
import io
import json
import re
import zipfile
from dataclasses import dataclass
from datetime import date, timedelta
from xml.etree import ElementTree

from rosterforge import FeedConfig, FeedSpec
from rosterforge.schemas import MAPPED_COLUMNS
from tests.support import RUN

_DOB_PARTS = ("dob_year", "dob_month", "dob_day")


@dataclass
class Record:
    file: dict
    feed: FeedSpec
    row: int
    payload: dict | None
    line: str | None = None

    @property
    def position(self) -> dict:
        vendor = self.file["source_vendor"]
        file_name = self.file["source_file"]
        return {
            "source_vendor": vendor,
            "source_file": file_name,
            "source_row": self.row,
        }

    @property
    def fields(self) -> dict:
        flattened = {}
        for key, value in (self.payload or {}).items():
            flattened |= (
                {f"{key}.{k}": v for k, v in value.items()}
                if isinstance(value, dict)
                else {key: value}
            )
        return {key: _as_text(value) for key, value in flattened.items()}

    @property
    def extra(self) -> dict:
        mapped_fields = {
            *self.feed.columns.values(),
            *MAPPED_COLUMNS,
            *(_DOB_PARTS if self.feed.is_json else ()),
        }
        return {
            key: value for key, value in self.fields.items() if key not in mapped_fields
        }

    @property
    def sameness(self) -> str:
        return (
            self.line
            if self.payload is None
            else json.dumps(self.payload, sort_keys=True)
        )

    def scanned(self, field: str) -> str | None:
        """Return a field as a scan reads it. For JSON, `dob_raw` always comes from the date parts, even if supplied."""
        if self.line is None or field != "dob_raw":
            return self.get(field)
        year, month, day = map(self.get, _DOB_PARTS)
        return None if None in (year, month, day) else f"{year}-{month:0>2}-{day:0>2}"

    def get(self, field: str | None) -> str | None:
        if self.line is None or field is None:
            return (self.payload or {}).get(field)
        if field == "dob_raw" and (assembled_dob := self.scanned(field)):
            return assembled_dob
        value = self.payload
        for key in field.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        return _as_text(value)

    def bronze(self) -> dict:
        """Return the bronze row, with `sameness` in place of the hash and `extra_payload` as canonical JSON."""
        mapped = {
            name: self.get(self.feed.columns.get(name)) for name in MAPPED_COLUMNS
        }
        return {
            **self.position,
            **{
                name: self.get(name) if value is None else value
                for name, value in mapped.items()
            },
            "load_run_id": RUN.id,
            "ingested_at": RUN.started_at,
            "source_extract_date": _extract_date(self.file["source_file"]),
            "record_hash_raw": self.sameness,
            "plan_type": self.feed.plan_type,
            "provider": self.feed.provider,
            "extra_payload": (
                json.dumps(self.extra, sort_keys=True) if self.extra else None
            ),
        }


def read_file(file: dict, feed: FeedSpec | None) -> tuple[str | None, list[Record]]:
    """Parse a file and return its failure reason (None on success) and its records."""
    if feed is None or feed.file_format is None:
        return "unsupported", []
    try:
        if feed.file_format == "jsonl":
            lines = filter(
                str.strip, re.split("\r?\n", file["content"].decode("utf-8-sig"))
            )
            records = [
                Record(file, feed, i, _parse_json_object(line), line)
                for i, line in enumerate(lines, 1)
            ]
        else:
            header, *rows = _table(file["content"], feed) or [[]]
            records = [
                Record(file, feed, i, _row_to_dict(header, row))
                for i, row in enumerate(rows, 1)
            ]
    except (UnicodeDecodeError, zipfile.BadZipFile):
        return "unreadable", []
    return (None if records else "empty"), records


def read_files(files: list[dict], config: FeedConfig) -> list[Record]:
    return [
        record
        for file in files
        for record in read_file(file, config.feed(file["source_vendor"]))[1]
    ]


def filter_expected_files(files: list[dict], expected: list[dict]) -> list[dict]:
    expected_keys = {
        (entry["source_file"], entry["source_vendor"]) for entry in expected
    }
    return [
        file
        for file in files
        if (file["source_file"], file["source_vendor"]) in expected_keys
    ]


def build_manifest_entry(entry: dict, files: list[dict], config: FeedConfig) -> dict:
    """Build the manifest entry for an expected file, omitting the free-text error message."""
    file = next(iter(filter_expected_files(files, [entry])), None)
    failure, records = (
        read_file(file, config.feed(entry["source_vendor"]))
        if file
        else ("missing", [])
    )
    return {
        "load_run_id": RUN.id,
        "source_vendor": entry["source_vendor"],
        "source_file": entry["source_file"],
        "relative_path": f"input/{entry['source_file']}",
        "size_bytes": len(file["content"]) if file else 0,
        "modified_time_utc": (
            file["modified_at"].isoformat(timespec="seconds") if file else ""
        ),
        "sha256": hashlib.sha256(file["content"]).hexdigest() if file else "",
        "row_count_read": len(records),
        "status": "failed" if failure else "success",
        "failure": failure,
    }


def _row_to_dict(header: list[str], row: list[str]) -> dict:
    return dict.fromkeys(header) | {
        name: value or None for name, value in zip(header, row, strict=False)
    }


def _table(content: bytes, feed: FeedSpec) -> list[list[str]]:
    if feed.file_format == "xlsx":
        header, *rows = _read_sheet(
            zipfile.ZipFile(io.BytesIO(content)), feed.sheet_name
        )
        return [header, *(row for row in rows if "".join(row).strip())]
    text = io.StringIO(content.decode("utf-8-sig"), newline="")
    return [row for row in csv.reader(text, delimiter=feed.separator) if row]


def _read_sheet(archive: zipfile.ZipFile, sheet_name: str) -> list[list[str]]:
    """Parse the subset of XLSX used by the test workbooks, in which every styled number is a date."""

    def read_part(path: str):
        return ElementTree.fromstring(
            archive.read(path[1:] if path.startswith("/") else f"xl/{path}")
        )

    rels = read_part("_rels/workbook.xml.rels")
    sheets = {
        sheet.get("name"): sheet
        for sheet in read_part("workbook.xml").find("{*}sheets")
    }
    active_name = list(sheets)[
        int(read_part("workbook.xml").find(".//{*}workbookView").get("activeTab"))
    ]
    selected_sheet = sheets[sheet_name if sheet_name in sheets else active_name]
    (sheet_rel,) = (
        rel for rel in rels if rel.get("Id") in selected_sheet.attrib.values()
    )
    string_tables = (
        read_part(rel.get("Target"))
        for rel in rels
        if rel.get("Type").endswith("Strings")
    )
    shared_strings = [item for strings in string_tables for item in strings]
    rows = []
    for row in read_part(sheet_rel.get("Target")).iterfind(".//{*}row"):
        cells = {}
        for i, cell in enumerate(row):
            cell_type = cell.get("t")
            value = cell.findtext("{*}v")
            if cell_type in ("s", "inlineStr"):
                value = "".join(
                    (
                        shared_strings[int(value)] if cell_type == "s" else cell
                    ).itertext()
                )
            elif cell_type in ("b", "e"):
                value = {"1": "true", "0": "false"}.get(value)
            elif cell.get("s"):
                value = str(date(1899, 12, 30) + timedelta(int(value)))
            cells[ord(cell.get("r")[0]) - ord("A") if cell.get("r") else i] = value
        rows.append([cells.get(i) or "" for i in range(max(cells, default=-1) + 1)])
    return rows


def _parse_json_object(line: str) -> dict | None:
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _as_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def _extract_date(path: str) -> date | None:
    for token in reversed(re.findall(r"(?<!\d)(\d{4}-\d\d-\d\d|\d{8})(?!\d)", path)):
        try:
            return date.fromisoformat(token)
        except ValueError:
            continue
    return None
