"""Read worksheet cells as strings. Spark has no built-in XLSX reader, so this runs inside executor tasks.

A workbook is a non-splittable zip archive, but the format limits each sheet to 1,048,576 rows.
"""

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
# Python treats these four separator characters as whitespace; Unicode does not.
_NON_SPACE = re.compile(r"[\S\x1c-\x1f]")
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

Cells = list[str]


def read_sheet(content: bytes | BinaryIO, sheet_name: str | None) -> Iterator[Cells]:
    """Yield the header (row 1) and non-blank data rows of the named sheet, falling back to the active sheet.

    Missing and error cells are read as empty strings. Raises if the content is not a complete workbook.
    """
    with ZipFile(
        io.BytesIO(content) if isinstance(content, bytes) else content
    ) as archive:
        reader = _WorkbookReader(archive)
        for index, row in enumerate(
            _iter_elements(archive, reader.sheet_path(sheet_name), "row")
        ):
            is_header = index == 0 and row.get("r", "1") == "1"
            if index == 0 and not is_header:
                yield []
            cells = reader.cells(row)
            if is_header or any(map(_NON_SPACE.search, cells)):
                yield cells


class _WorkbookReader:
    """Decodes cells using the workbook's shared strings, date styles and date system."""

    def __init__(self, archive: ZipFile):
        path = _read_relationships(archive, "")["officeDocument"]
        self.root = ElementTree.fromstring(archive.read(path))
        self.namespace = self.root.tag.removesuffix("workbook")
        self.links = _read_relationships(archive, path)
        self.strings, self.date_styles = [], set()
        if "sharedStrings" in self.links:
            self.strings = [
                self._text(item)
                for item in _iter_elements(archive, self.links["sharedStrings"], "si")
            ]
        if "styles" in self.links:
            self.date_styles = _find_date_styles(
                ElementTree.fromstring(archive.read(self.links["styles"]))
            )
        self.counts_from_1904 = self._setting("workbookPr", "date1904") in ("1", "true")

    def sheet_path(self, name: str | None) -> str:
        """Return the archive path of the named sheet, falling back to the active sheet."""
        sheets = self.root.findall("{*}sheets/{*}sheet")
        matches = [sheet for sheet in sheets if sheet.get("name") == name]
        sheet = (
            matches[0]
            if matches
            else sheets[int(self._setting("workbookView", "activeTab") or 0)]
        )
        (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
        return self.links[rel_id]

    def cells(self, row: Element) -> Cells:
        """Return a row's values in column order. XLSX omits empty cells, so gaps are padded by cell reference."""
        cells = []
        for cell in row.findall(self.namespace + "c"):
            column = _column_number(cell.get("r", "").rstrip("0123456789"))
            if column > len(cells) + 1:
                cells += [""] * (column - 1 - len(cells))
            cells.append(self._value(cell))
        return cells

    def _setting(self, tag: str, attribute: str) -> str | None:
        element = self.root.find(".//{*}" + tag)
        return None if element is None else element.get(attribute)

    def _value(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext(self.namespace + "v")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self.namespace + "is")))
        if not value or cell_type == "e":
            return ""
        if cell_type == "s":
            return self.strings[int(value)]
        if cell_type == "b":
            return "true" if value in ("1", "true") else "false"
        if cell_type == "d":
            return value.partition("T")[0]
        if cell_type == "n":
            return self._number(
                value, is_date=int(cell.get("s", 0)) in self.date_styles
            )
        return value

    def _number(self, value: str, is_date: bool) -> str:
        number = Decimal(value)
        if is_date:
            # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
            epoch = date(1899, 12, 31 if 0 < number < 60 else 30)
            epoch = date(1904, 1, 1) if self.counts_from_1904 else epoch
            if 1 <= epoch.toordinal() + number < date.max.toordinal() + 1:
                return (epoch + timedelta(days=float(number))).isoformat()
        integral = number.to_integral_value()
        return f"{integral:f}" if number == integral else value

    def _text(self, item: Element) -> str:
        """Concatenate a string's rich text runs, excluding phonetic hints."""
        text_runs = (item, *item.findall(self.namespace + "r"))
        text = "".join(
            text_run.findtext(self.namespace + "t", "") for text_run in text_runs
        )
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(letters: str) -> int:
    """Convert column letters to a 1-based index (`A` is 1, `AA` is 27). Columns have at most three letters."""
    number = 0
    for letter in letters[:3]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of an archive part's relationships, keyed by both ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            path
        )
    return targets


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    with archive.open(part) as xml:
        suffix = "}" + tag
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _find_date_styles(styles: Element) -> set[int]:
    is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            symbol in symbols for symbol in "ymd"
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        index
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }
