"""Spark regular expressions that split the text formats into records and fields.

A quote opens a quoted field only at the start of a field. Anywhere else, or if it is still unclosed at the
end of the file, it is treated as a literal character.
All quantifiers are possessive (`++`, `*+`) to avoid backtracking, regardless of value length.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterforge.config import DELIMITED_FORMATS, FeedConfig
from rosterforge.functions.expressions import vendor_case, vendor_value
from rosterforge.functions.text import SPACE
from rosterforge.schemas import VENDOR

# Matches a quoted field up to, but excluding, its closing quote. A doubled quote is an escaped quote.
_OPEN_QUOTED = r'"(?:[^"]++|"")*+'
_QUOTED = rf'{_OPEN_QUOTED}"'
# Only LF and CRLF are line terminators.
_BARE_CR = r"\r(?!\n)"
_AT_LINE_START = r"(?<![^\n])"
_LINE_IS_NOT_BLANK = rf"(?=[{SPACE}&&[^\n]]*+[^\n])"
_JSON_RECORD = rf"{_AT_LINE_START}{_LINE_IS_NOT_BLANK}(?:[^\r\n]++|{_BARE_CR})++"


def split_records(text: Column, config: FeedConfig) -> Column:
    """Split text into records by vendor format, keeping the header and dropping terminators and empty lines."""
    patterns = {
        vendor: _delimited_record_pattern(separator)
        for vendor, separator in _separators_by_vendor(config).items()
    }
    patterns |= dict.fromkeys(config.vendors("jsonl"), _JSON_RECORD)
    return F.regexp_extract_all(text, vendor_value(patterns), 0)


def split_fields(record: Column, config: FeedConfig) -> Column:
    """Split a record into unquoted fields. Return null for vendors that send JSON."""
    separators = _separators_by_vendor(config) | dict.fromkeys(
        config.vendors("xlsx"), ","
    )
    return vendor_case(
        separators,
        lambda separator: _split_delimited_fields(record, separator),
        "array<string>",
    )


def field_names(first_record: Column, config: FeedConfig) -> Column:
    """Return a file's field names from its header, or 1-based positions for headerless feeds."""
    fields = split_fields(first_record, config)
    headerless_vendors = [
        feed.source_vendor for feed in config.feeds if not feed.has_header
    ]
    if not headerless_vendors:
        return fields
    positions = F.transform(fields, lambda _, index: (index + 1).cast("string"))
    return F.when(F.col(VENDOR).isin(headerless_vendors), positions).otherwise(fields)


def join_fields(cells: list[str]) -> str:
    """Serialize a worksheet row as the comma-separated record that `split_fields` expects."""
    return ",".join(map(_quote, cells))


def has_unclosed_quote(line: Column, config: FeedConfig) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""

    def ends_inside_quotes(separator: str) -> Column:
        closed_field = rf'(?:{_QUOTED}|(?!")){_until_separator_pattern(separator)}{re.escape(separator)}'
        return line.rlike(rf"(?s)\A(?:{closed_field})*+{_OPEN_QUOTED}\z")

    return line.contains('"') & F.coalesce(
        vendor_case(_separators_by_vendor(config), ends_inside_quotes, "boolean"),
        F.lit(False),
    )


def _separators_by_vendor(config: FeedConfig) -> dict[str, str]:
    return {
        feed.source_vendor: feed.separator
        for feed in config.only(*DELIMITED_FORMATS).feeds
    }


def _delimited_record_pattern(separator: str) -> str:
    """Build a regex matching plain text, quoted fields and literal quotes up to an unquoted line terminator."""
    at_field_start = rf"(?<=\A|\n|{re.escape(separator)})"
    return rf'(?:[^"\r\n]++|{at_field_start}{_QUOTED}|"|{_BARE_CR})++'


def _until_separator_pattern(separator: str) -> str:
    return rf"(?:(?!{re.escape(separator)}).)*+"


def _split_delimited_fields(record: Column, separator: str) -> Column:
    # Prepend a separator so that every field follows one and empty fields also match.
    field_pattern = rf"(?s){re.escape(separator)}((?:{_QUOTED})?+{_until_separator_pattern(separator)})"
    matches = F.regexp_extract_all(
        F.concat(F.lit(separator), record), F.lit(field_pattern), 1
    )
    simple_split = F.split(record, re.escape(separator))
    return F.when(record.contains('"'), F.transform(matches, _unquote)).otherwise(
        simple_split
    )


def _quote(cell: str) -> str:
    return '"' + cell.replace('"', '""') + '"' if '"' in cell or "," in cell else cell


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)
