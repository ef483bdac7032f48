"""Helpers for building XLSX test workbooks from row XML."""

import io
import zipfile
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Styles 1 and 2 are date formats; 0 and 3 are number formats.
_STYLES = r"""
    <numFmts>
        <numFmt numFmtId="164" formatCode="d\.m\.yyyy"/>
        <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/>
    </numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""


def make_sheet_row(row_number: int, *values: str) -> str:
    """Return the XML for a row of inline string cells."""
    cells = "".join(
        f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>' for value in values
    )
    return f'<row r="{row_number}">{cells}</row>'


def make_sheet(*rows: list[str]) -> str:
    """Return the XML for rows of inline string cells, numbered from 1."""
    return "".join(
        make_sheet_row(row_number, *row) for row_number, row in enumerate(rows, 1)
    )


def make_workbook(
    sheets: dict[str, str], active: int = 0, strings: str = "", settings: str = ""
) -> bytes:
    """Build an XLSX file from a mapping of sheet names to row XML, with optional shared strings."""
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="l{i}"/>' for i, name in enumerate(sheets)
    )
    workbook_xml = f'{settings}<bookViews><workbookView activeTab="{active}"/></bookViews><sheets>{sheets_xml}</sheets>'
    targets = [("worksheet", f"sheets/{i}.xml") for i in range(len(sheets))]
    targets += [("sharedStrings", "/xl/strings.xml"), ("styles", "styles.xml")]
    parts = {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{workbook_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(targets),
        "xl/strings.xml": f"<sst {_MAIN_XMLNS}>{strings}</sst>",
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES}</styleSheet>",
    }
    for i, rows_xml in enumerate(sheets.values()):
        parts[f"xl/sheets/{i}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml)
    return buffer.getvalue()


def _relationships_xml(targets: list[tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="l{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"
