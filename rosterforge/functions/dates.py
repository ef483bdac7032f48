"""Date and time expressions. Timestamps are evaluated in UTC, regardless of the session time zone."""

import re
from collections.abc import Mapping
from datetime import date
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterforge.functions.expressions import vendor_case
from rosterforge.functions.text import SPACE

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_NUMERIC_DIRECTIVES = {"%Y", "%m", "%d"}
_DIRECTIVES = {*_NUMERIC_DIRECTIVES, "%b"}
_YEAR = r"(?!0000)\d{4}"
_DATE_IN_PATH = rf"(?<!\d){_YEAR}(?:-\d\d-\d\d|\d{{4}})(?!\d)"
_EMPTY_DATE_PARTS = "--"


def parse_date(column: str, date_format: str) -> Column:
    """Parse a trimmed string using a format of `%Y`, `%m`, `%b` and `%d`, returning null on failure.

    The whole string must match and be a valid date. Leading zeros on months and days are optional unless
    they are adjacent to another numeric field, as in `%Y%m%d`. A format missing the year, month or day
    always returns null.
    """
    return _try_parse_date_parts(_extract_date_parts(column, date_format))


def parse_vendor_date(column: str, date_formats: Mapping[str, str]) -> Column:
    """Like `parse_date`, but use the format of each row's vendor. Return null if the vendor has none."""
    return _try_parse_date_parts(
        vendor_case(
            date_formats, lambda fmt: _extract_date_parts(column, fmt), "string"
        )
    )


def join_date_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a `year-MM-DD` string without truncation or validation. Return null if any part is null."""
    month, day = (
        F.lpad(part, F.greatest(F.length(part), F.lit(2)), "0") for part in (month, day)
    )
    return F.concat(year, F.lit("-"), month, F.lit("-"), day)


@cache
def date_in_path(column: str) -> Column:
    """Extract the last valid `yyyy-MM-dd` or `yyyyMMdd` date from a path, or null if there is none."""
    dates = F.transform(
        F.regexp_extract_all(column, F.lit(_DATE_IN_PATH), 0),
        lambda token: F.regexp_replace(
            token, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"
        ).try_cast("date"),
    )
    return F.try_element_at(F.array_compact(dates), F.lit(-1))


def floor_time(timestamp: Column | str, seconds: int = 1) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the Unix epoch."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to `timestamp_ntz` in UTC, truncated to whole seconds."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. `2024-12-31T08:05:19+00:00`."""
    return F.concat(
        F.translate(to_utc_timestamp_ntz(timestamp).cast("string"), " ", "T"),
        F.lit("+00:00"),
    )


def age_in_years(dob: Column | str, as_of: date) -> Column:
    """Return the age in completed years as of the given date."""
    is_before_birthday = (
        F.month(dob) * 100 + F.dayofmonth(dob) > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(dob) - is_before_birthday.cast("int")


def date_at_age(dob: Column | str, age: int) -> Column:
    """Return the date a person reaches `age`. A 29 February birthday falls on 1 March in non-leap years."""
    return F.date_add(
        F.make_date(F.year(dob) + age, F.month(dob), F.lit(1)), F.dayofmonth(dob) - 1
    )


@cache
def _extract_date_parts(column: str, date_format: str) -> Column:
    """Extract a `year-month-day` string. All three parts are empty if the value doesn't match the format.

    Uses a regex because Spark's datetime patterns also accept signed years and years over four digits.
    """
    tokens = re.findall(r"%[Ymbd]|.", date_format, flags=re.DOTALL)
    pattern, groups = "", {}
    for prev_token, token, next_token in zip(
        ["", *tokens], tokens, [*tokens[1:], ""], strict=False
    ):
        subpattern = _token_pattern(
            token, touches_number=bool({prev_token, next_token} & _NUMERIC_DIRECTIVES)
        )
        if token in _DIRECTIVES and token not in groups:
            groups[token] = f"${len(groups) + 1}"
            subpattern = f"({subpattern})"
        pattern += subpattern
    parts = [groups.get("%Y"), groups.get("%m", groups.get("%b")), groups.get("%d")]
    if None in parts:
        return F.lit(_EMPTY_DATE_PARTS)
    pattern_with_fallback = rf"(?s)\A(?:{SPACE}*+{pattern}(?<!{SPACE}){SPACE}*+\z|.*)"
    return F.regexp_replace(column, pattern_with_fallback, "-".join(parts))


def _token_pattern(token: str, touches_number: bool) -> str:
    leading_zero = "0" if touches_number else "0?"
    patterns = {
        "%Y": _YEAR,
        "%m": f"(?:{leading_zero}[1-9]|1[0-2])",
        "%b": f"(?i:{'|'.join(MONTHS)})",
        "%d": f"(?:{leading_zero}[1-9]|[12][0-9]|3[01])",
    }
    return patterns.get(token, re.escape(token))


def _try_parse_date_parts(year_month_day: Column) -> Column:
    # Null out non-matching values first, since each parse failure throws a costly exception internally.
    return F.try_to_date(
        F.nullif(year_month_day, F.lit(_EMPTY_DATE_PARTS)), "yyyy-[M][MMM]-d"
    )
