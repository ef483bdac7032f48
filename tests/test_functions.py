"""Unit tests for the column expression helpers."""

import json
import re
import sys
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterforge.functions import dates, documents, text
from rosterforge.functions.expressions import percentage

ALL_CHARACTERS = [
    chr(code_point)
    for code_point in range(sys.maxunicode + 1)
    if not 0xD800 <= code_point <= 0xDFFF
]


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on column `v` and maps each input to its result."""

    def run(expression, inputs) -> dict:
        table = (
            spark.createDataFrame(pa.table({"v": list(inputs)}))
            .select("v", expression)
            .toArrow()
        )
        return dict(zip(*(column.to_pylist() for column in table.columns), strict=True))

    return run


def test_normalize_name_casefolds_and_keeps_ascii_alphanumerics(evaluate):
    expected = {
        "O'Brien-Smith": "obriensmith",
        "José": "jos",
        " Strauß 2": "strauss2",
        "李": "",
        None: None,
    }
    assert evaluate(text.normalize_name("v"), expected) == expected


def test_normalize_name_matches_python_casefold_for_all_characters(evaluate):
    chunks = [
        "0".join(ALL_CHARACTERS[i : i + 500])
        for i in range(0, len(ALL_CHARACTERS), 500)
    ]
    expected = {chunk: re.sub("[^a-z0-9]", "", chunk.casefold()) for chunk in chunks}
    assert evaluate(text.normalize_name("v"), chunks) == expected


def test_comparable_name_retains_fully_non_ascii_names(evaluate):
    expected = {" Иванов\t": "иванов", "Иванов Jr": "jr", None: None}
    assert evaluate(text.comparable_name("v"), expected) == expected


def test_whitespace_helpers_use_unicode_whitespace(evaluate):
    (spaces,) = evaluate(
        F.regexp_replace("v", f"[^{text.SPACE}]+", ""), ["".join(ALL_CHARACTERS)]
    ).values()
    assert spaces == text.WHITE_SPACE
    expected = {
        f"{spaces}a \tb{spaces}": "a \tb",
        spaces: "",
        "\x1fà": "\x1fà",
        None: None,
    }
    assert evaluate(text.strip("v"), expected) == expected
    assert evaluate(text.is_blank("v"), expected) == {
        value: not stripped for value, stripped in expected.items()
    }


@pytest.mark.parametrize(
    ("date_format", "valid", "invalid"),
    [
        (
            "%m/%d/%Y",
            ["01/05/1990", "1/5/1990", "\xa01/5/1990\n"],
            ["99/99/9999", "02/30/1990", "01/05/90"],
        ),
        (
            "%Y%m%d",
            ["19900105"],
            ["19901305", "1990015", "199001050", "00000105", "19900105.0"],
        ),
        (
            "%d-%b-%Y",
            ["05-Jan-1990", "5-JAN-1990"],
            ["05-January-1990", "05-01-1990", "29-Feb-1900"],
        ),
        (
            "%Y-%m-%d",
            ["1990-1-05"],
            ["1990-01-05T00:00", "+1990-01-05", "1990-01", "1990-Jan-05", "--"],
        ),
        ("%d.%m.%Y", ["5.1.1990"], ["5x1x1990", "5.1.1990\n5.1.1990", "٥.١.١٩٩٠"]),
        ("%d $(%m) %Y", ["5 $(1) 1990"], ["5  $(1) 1990"]),
        ("%Y-%m", [], ["1990-01"]),
        ("", [], ["1990-01-05"]),
    ],
)
def test_parse_date_requires_matching_format_and_valid_date(
    evaluate, date_format, valid, invalid
):
    expected = dict.fromkeys(valid, date(1990, 1, 5)) | dict.fromkeys(
        [*invalid, "", None]
    )
    assert evaluate(dates.parse_date("v", date_format), expected) == expected


@pytest.mark.parametrize("date_format", ["%m/%d/%Y", "%Y%m%d", "%d-%b-%Y"])
def test_parse_date_handles_every_day_of_leap_year(evaluate, date_format):
    days = [date(2000, 1, 1) + timedelta(offset) for offset in range(366)]
    expected = {day.strftime(date_format): day for day in days}
    assert evaluate(dates.parse_date("v", date_format), expected) == expected


def test_join_date_parts_pads_without_truncating(evaluate):
    parts = (F.get(F.split("v", " "), i) for i in range(3))
    expected = {"2016 5 21": "2016-05-21", "2016 123 1": "2016-123-01", "2016 5": None}
    assert evaluate(dates.join_date_parts(*parts), expected) == expected


def test_date_in_path_returns_last_valid_date(evaluate):
    expected = {
        "2024-12-01/a_20241202.csv": date(2024, 12, 2),
        "20241201/a_2024-02-30.csv": date(2024, 12, 1),
        "a_20241230174500.csv": None,
        "a_2024-1201.csv": None,
    }
    assert evaluate(dates.date_in_path("v"), expected) == expected


def test_ages_and_birthdays_around_a_leap_day(evaluate):
    ages = {date(2008, 2, 28): 18, date(2008, 2, 29): 17}
    assert evaluate(dates.age_in_years("v", date(2026, 2, 28)), ages) == ages
    birthdays = {
        date(2008, 2, 28): date(2026, 2, 28),
        date(2008, 2, 29): date(2026, 3, 1),
    }
    assert evaluate(dates.date_at_age("v", 18), birthdays) == birthdays


def test_datetime_helpers_ignore_session_time_zone(evaluate, set_conf):
    set_conf({"spark.sql.session.timeZone": "Asia/Kolkata"})
    timestamp = datetime(2024, 12, 31, 23, 5, 19, 999_999, UTC)
    assert evaluate(dates.format_utc_timestamp("v"), [timestamp]) == {
        timestamp: "2024-12-31T23:05:19+00:00"
    }
    hour = datetime(2024, 12, 31, 23, tzinfo=UTC)
    assert evaluate(dates.floor_time("v", 3600), [timestamp]) == {timestamp: hour}
    assert evaluate(dates.parse_date("v", "%Y%m%d"), ["00010101"]) == {
        "00010101": date(1, 1, 1)
    }


def test_parse_object_accepts_only_a_single_json_object(evaluate):
    expected = dict.fromkeys(["{}", ' {"a": [1]}\r'], True)
    expected |= dict.fromkeys(
        ["{} {}", "{},1", "{}]", '{"a":', "[{}]", "null", "{'a':1}", "", None], False
    )
    assert evaluate(documents.parse_object("v").isNotNull(), expected) == expected


@pytest.mark.parametrize(
    "key", ["plain", "with space", "a.b", 'say "x"', "it's [0]", "what?", "\\", ""]
)
def test_get_json_value_supports_arbitrary_keys(evaluate, key):
    expected = {
        json.dumps({"in": {key: 7}}): "7",
        json.dumps({"in": json.dumps({key: 7})}): None,
        "{}": None,
    }
    assert (
        evaluate(
            documents.get_json_value(documents.parse_object("v"), ["in", key]), expected
        )
        == expected
    )


def test_percentage_rounds_half_up(evaluate):
    expected = {201: 1.01, 1: 0.01, 0: 0.0, 20_000: 100.0}
    assert evaluate(percentage(F.col("v"), F.lit(20_000)), expected) == expected
