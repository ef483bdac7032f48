"""Unit tests for the eligibility rules and the unified table."""

import hashlib
from datetime import date, timedelta

import pytest

from rosterforge.config import DEFAULT_POLICY, EligibilityPolicy
from rosterforge.operators.copies import count_records
from rosterforge.operators.eligibility import accepted_records, judge_records
from rosterforge.operators.unified import unify_members
from rosterforge.scale.checkpoints import materialize
from rosterforge.schemas import UNIFIED
from tests.support import (
    CONFIG,
    make_bronze_df,
    collect_dicts,
    partition_sizes,
    make_bronze_row,
    values,
)


@pytest.fixture(params=["ordinary", "hot"])
def outcomes(request, spark):
    """Provide a function returning outcomes in source row order, for both the regular and hot-key paths."""
    if request.param == "hot":
        request.getfixturevalue("small_groups_are_hot")

    def get_outcomes(*rows: dict, policy=DEFAULT_POLICY) -> list[str]:
        return values(
            judge_records(make_bronze_df(spark, *rows), CONFIG, policy), "outcome"
        )

    return get_outcomes


def test_first_matching_rule_determines_outcome(outcomes):
    cases = [
        ("MISSING_REQUIRED", {"subscriber_id_raw": "\t", "dob_raw": "never"}),
        ("DUPLICATE_RECORD", {"subscriber_id_raw": "\t", "dob_raw": "never"}),
        ("INVALID_DOB", {"dob_raw": "1980-02-30", "relationship_raw": "X"}),
        ("UNKNOWN_RELATIONSHIP", {"relationship_raw": "X", "is_active_raw": "N"}),
        ("INACTIVE", {"is_active_raw": " Term ", "dob_raw": "2020-01-01"}),
        ("INACTIVE", {"is_active_raw": "0"}),
        ("UNDER_18", {"dob_raw": "2007-01-02"}),
        ("ACCEPTED", {"dob_raw": "2007-01-01"}),
        ("ACCEPTED", {"is_active_raw": "maybe"}),
        ("PLAN_CONFLICT", {"first_name_raw": " A-DA"}),
        ("DUPLICATE_RECORD", {"first_name_raw": " A-DA"}),
        ("ACCEPTED", {"plan_type": "dental"}),
        ("INACTIVE", {"first_name_raw": "Bo", "is_active_raw": "N"}),
        ("NO_MEDICAL", {"first_name_raw": "Bo", "plan_type": "dental"}),
    ]
    rows = [
        make_bronze_row(row, **overrides) for row, (_, overrides) in enumerate(cases)
    ]
    assert outcomes(*reversed(rows)) == [outcome for outcome, _ in cases]


def test_stored_copies_and_other_runs_are_not_flagged_as_duplicates(outcomes):
    assert outcomes(
        make_bronze_row(1),
        make_bronze_row(1),
        make_bronze_row(1),
        make_bronze_row(2, load_run_id="r2"),
    ) == ["ACCEPTED", "ACCEPTED"]


def test_duplicate_detection_requires_exact_match(outcomes):
    locations = [(None, "x"), ("x", None), ("x", ""), ("", "x"), (None, "x")]
    actual = outcomes(
        *(
            make_bronze_row(row, city=city, state=state)
            for row, (city, state) in enumerate(locations)
        )
    )
    assert actual == [
        "ACCEPTED",
        "PLAN_CONFLICT",
        "PLAN_CONFLICT",
        "PLAN_CONFLICT",
        "DUPLICATE_RECORD",
    ]


def test_parseable_duplicate_from_another_vendor_grants_no_coverage(outcomes):
    other_vendor = {"source_vendor": "pipe", "dob_raw": "5/6/1980"}
    actual = outcomes(
        make_bronze_row(1, dob_raw="5/6/1980"),
        make_bronze_row(2, **other_vendor),
        make_bronze_row(3, **other_vendor, plan_type="dental"),
    )
    assert actual == ["INVALID_DOB", "DUPLICATE_RECORD", "NO_MEDICAL"]


def test_as_of_date_and_min_age_are_configurable(outcomes):
    policy = EligibilityPolicy(as_of=date(2029, 2, 28), min_age=21)
    actual = outcomes(
        make_bronze_row(1, dob_raw="2008-02-28"),
        make_bronze_row(2, dob_raw="2008-02-29"),
        policy=policy,
    )
    assert actual == ["ACCEPTED", "UNDER_18"]


def test_member_attributes_come_only_from_medical_record(spark):
    dental = {
        "source_vendor": "book",
        "plan_type": "dental",
        "provider": "Book Dental",
        "plan_id": "D1",
    }
    bronze_df = make_bronze_df(
        spark,
        make_bronze_row(10, first_name_raw=" ADA\t", relationship_raw="s"),
        make_bronze_row(2, **dental, subscriber_id_raw="other", city="Ash"),
        make_bronze_row(9, plan_type="hearing"),
    )
    (member,) = collect_dicts(unify_members(accepted_records(bronze_df, CONFIG)))
    assert member == dict.fromkeys(UNIFIED.names) | {
        "member_id_canonical": hashlib.sha256(b"ada|quill|1980-05-06").hexdigest(),
        "family_id": "comma:S1",
        "relationship": "spouse",
        "first_name": "ADA",
        "last_name": "Quill",
        "dob": date(1980, 5, 6),
        "medical_provider": "Comma Care",
        "medical_plan_id": "M1",
        "dental_provider": "Book Dental",
        "dental_plan_id": "D1",
        "source_lineage": "book:a.csv:2;comma:a.csv:10;comma:a.csv:9",
        "load_run_id": "r1",
    }


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        (lambda row: {}, {"ACCEPTED": 1, "DUPLICATE_RECORD": 11_999}),
        (lambda row: {"city": f"C{row}"}, {"ACCEPTED": 1, "PLAN_CONFLICT": 11_999}),
        (
            lambda row: {"dob_raw": str(date(1950, 1, 1) + timedelta(row))},
            {"ACCEPTED": 12_000},
        ),
        (
            lambda row: {"city": f"C{row}", "dob_raw": None},
            {"MISSING_REQUIRED": 12_000},
        ),
    ],
    ids=["one content", "one member", "one name", "no member"],
)
def test_hot_name_key_is_spread_across_partitions(spark, set_conf, changes, expected):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    bronze_df = materialize(
        make_bronze_df(
            spark, *(make_bronze_row(row, **changes(row)) for row in range(12_000))
        )
    )
    outcomes_df = materialize(judge_records(bronze_df, CONFIG).select("outcome"))
    assert dict(outcomes_df.groupBy("outcome").count().collect()) == expected
    assert max(partition_sizes(outcomes_df)) < 2_000


def test_record_count_is_exact_for_boundary_row_numbers(spark):
    row_numbers = [0, 1, 63, 64, 65, 128, -1, -64, 2**40, 2**63 - 1]
    rows = [
        make_bronze_row(number, source_file=name)
        for number in row_numbers
        for name in ("a", "b")
    ]
    assert collect_dicts(count_records(make_bronze_df(spark, *rows, *rows[:7]))) == [
        {"stored_rows": 27, "records": 20}
    ]
