"""Tests for the physical plan properties that job performance depends on at scale."""

import re

import pytest

from rosterforge.operators.copies import deduplicate_for_write
from rosterforge.operators.eligibility import accepted_records
from rosterforge.operators.manifest import count_file_rows
from rosterforge.operators.silver import to_silver
from rosterforge.operators.unified import unify_members
from rosterforge.queries.catalog import all_queries
from rosterforge.sources.tables import InputTables
from tests.support import get_executed_plan

QUERIES = all_queries()
# The JVM does not JIT-compile methods above this bytecode size; they are interpreted, which is much slower.
MAX_COMPILED_METHOD_BYTES = 8_000


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (?:hash|range|Round|Single)", plan))


@pytest.fixture
def tables(spark, sample_dir) -> InputTables:
    return InputTables(spark, sample_dir)


def test_bronze_to_members_uses_one_scan_and_one_shuffle(tables):
    plan = get_executed_plan(
        unify_members(accepted_records(tables.bronze, tables.config))
    )
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)
    assert "extra_payload" not in plan and "record_hash_raw" not in plan


def test_normalization_does_not_shuffle(tables):
    assert (
        count_shuffles(get_executed_plan(to_silver(tables.bronze, tables.config))) == 0
    )


def test_silver_deduplication_and_write_partitioning_share_one_shuffle(tables):
    assert (
        count_shuffles(
            get_executed_plan(
                to_silver(deduplicate_for_write(tables.bronze), tables.config)
            )
        )
        == 1
    )


def test_raw_text_file_content_is_not_shuffled_or_sorted(tables, set_conf, capsys):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    config = tables.config.only("csv", "txt", "jsonl")
    count_file_rows(tables.delivery.blocks(config)).explain("formatted")
    tables.delivery.expected_blocks(config).explain("formatted")
    operator_inputs = re.findall(
        r"\) (?:Exchange|Sort)\nInput .*", capsys.readouterr().out
    )
    assert not any("content#" in columns for columns in operator_inputs)
    assert sum("records#" in columns for columns in operator_inputs) == 1


def test_audit_renormalizes_only_traced_rows(spark, sample_dir):
    plan = get_executed_plan(QUERIES["data_audit"](spark, sample_dir))
    assert plan.count("AS first_name_norm") == 1 and "SortAggregate" not in plan
    assert plan.index("AS first_name_norm") < plan.index("LeftSemi")


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": 1_000})
    assert "EqualTo(source_vendor,medical_provider_a)" in get_executed_plan(
        QUERIES["scan_csv"](spark, sample_dir)
    )
    assert "content" not in get_executed_plan(
        QUERIES["delivery_timeliness"](spark, sample_dir)
    )
    assert "first_name_raw" not in get_executed_plan(
        QUERIES["relationship_matrix"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "scan_jsonl",
        "data_audit",
        "date_format_shift",
        "employer_census",
        "member_changes",
    ],
)
def test_queries_avoid_slow_operators_and_stay_within_jit_limit(
    spark, sample_dir, set_conf, capsys, name
):
    set_conf({"spark.sql.adaptive.enabled": False})
    df = QUERIES[name](spark, sample_dir)
    df.explain()
    df.explain("codegen")
    plan = capsys.readouterr().out
    assert not re.search("EvalPython|CartesianProduct|NestedLoop", plan)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan)))
        < MAX_COMPILED_METHOD_BYTES
    )
