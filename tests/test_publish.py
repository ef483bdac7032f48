"""Tests for published tables and exports: output files, integrity checks and rerun behavior."""

import csv
import json
from datetime import date, timedelta

import pytest

from rosterforge.config import Run
from rosterforge.errors import IntegrityError
from rosterforge.plans import publish
from rosterforge.schemas import MATCH_REVIEWS, PAYLOAD
from rosterforge.sinks.formats import empty_dataframe
from rosterforge.sinks.warehouse import Warehouse
from tests.support import (
    CONFIG,
    NOON,
    make_bronze_df,
    make_csv,
    list_data_files,
    landed,
    make_load,
    make_bronze_row,
    values,
    write_files,
)


def names(members_df) -> list[tuple]:
    return values(
        members_df, "load_run_id", "first_name", by=["load_run_id", "first_name"]
    )


def test_deliver_folder_respects_as_of_date(spark, tmp_path, warehouse):
    input_dir = write_files(
        tmp_path / "input",
        {"comma.csv": make_csv("Ada") + "S0,Bo,Quill,1980-05-07,S\n"},
    )
    members_df = publish.deliver_folder(
        spark, input_dir, warehouse.path, CONFIG, "r1", as_of=date(1998, 5, 6)
    )
    assert names(members_df) == [("r1", "Ada")]
    report = values(warehouse.rejection_report.read(), "outcome", "share", by="outcome")
    assert report == [("ACCEPTED", 0.5), ("UNDER_18", 0.5)]


def test_missing_payload_fails_delivery(warehouse):
    job = make_load(warehouse, landed("comma.csv", make_csv("Ada", "Bo")))
    job.write_payloads = lambda: warehouse.payloads.replace_run(
        job.run.id, job.staged.limit(1)
    )
    with pytest.raises(IntegrityError, match="'payload_faults': 1"):
        publish.deliver_unified(job)
    assert not warehouse.unified.run_ids()


def test_invalid_run_is_not_published_and_last_valid_run_is_served(warehouse):
    for run_id, name in (("r1", "Ada"), ("r2", "Bo")):
        make_load(
            warehouse, landed("comma.csv", make_csv(name)), run=Run.named(run_id)
        ).execute()
    warehouse.silver.replace_run(
        "r2", warehouse.silver.read("r2").replace(1, 7, "source_row")
    )
    report_df = publish.publish_validated_runs(warehouse.layers(), CONFIG, warehouse)
    assert sorted(report_df.collect()) == [
        ("r1", 1, 0, 0, 0, True, 1, "r1"),
        ("r2", 1, 0, 2, 0, False, 0, "r1"),
    ]
    assert names(publish.serving_members(warehouse)) == [("r1", "Ada")]
    assert warehouse.rejection_report.run_ids() == ["r1"]
    validations = values(
        warehouse.validations.read(),
        "published",
        "sample.first_name_norm",
        by="load_run_id",
    )
    assert validations == [(True, ["ada"]), (False, ["bo"])]


def test_confirmed_match_restores_coverage_for_misspelled_name(spark, warehouse):
    dental = {"plan_type": "dental", "plan_id": "D1"}
    bronze_df = make_bronze_df(
        spark,
        make_bronze_row(1),
        make_bronze_row(2, first_name_raw="Adda", **dental),
        make_bronze_row(3, first_name_raw="Bo"),
    )
    decisions = [(1, 3, True), (3, 1, False), (2, 1, True), (1, 2, None)]
    rows = [
        (
            -day,
            NOON + timedelta(day),
            "r1",
            "comma",
            "a.csv",
            left,
            "comma",
            "a.csv",
            right,
            is_match,
        )
        for day, (left, right, is_match) in enumerate(decisions)
    ]
    reviews_df = spark.createDataFrame(rows, MATCH_REVIEWS)
    merged_df = publish.apply_steward_decisions(
        bronze_df, reviews_df, CONFIG, warehouse
    )
    assert values(merged_df, "old_outcome", "new_outcome") == [
        ("ACCEPTED",) * 2,
        ("NO_MEDICAL", "ACCEPTED"),
    ]
    members = values(
        warehouse.unified.read(), "first_name", "dental_plan_id", by="first_name"
    )
    assert members == [("Ada", "D1"), ("Bo", None)]
    assert spark.read.parquet(f"{warehouse.path}/member_merges").count() == 2


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_republishing_run_overwrites_only_that_run(spark, tmp_path, file_format):
    warehouse = Warehouse(spark, str(tmp_path), file_format)
    publish.publish_unified(
        make_bronze_df(spark, make_bronze_row(1), make_bronze_row(1, load_run_id="r2")),
        CONFIG,
        warehouse,
    )
    publish.publish_unified(
        make_bronze_df(spark, make_bronze_row(1, first_name_raw='B"o')),
        CONFIG,
        warehouse,
    )
    assert names(warehouse.unified.read()) == [("r1", 'B"o'), ("r2", "Ada")]


def test_constraint_violation_blocks_publishing_members(spark, warehouse, monkeypatch):
    original_fn = publish.unify_members
    monkeypatch.setattr(
        publish, "unify_members", lambda df: original_fn(df).replace("employee", "boss")
    )
    with pytest.raises(IntegrityError, match=r"enum on relationship \(1 rows\)"):
        publish.publish_unified(
            make_bronze_df(spark, make_bronze_row(1)), CONFIG, warehouse
        )
    assert not list_data_files(warehouse.path)


def test_row_count_mismatch_blocks_publishing_rejection_report(
    spark, warehouse, monkeypatch
):
    original_fn = publish.judge_records
    monkeypatch.setattr(
        publish,
        "judge_records",
        lambda *args: original_fn(*args).filter("source_row = 1"),
    )
    with pytest.raises(IntegrityError, match="2 records came in, but 1"):
        publish.publish_rejection_report(
            make_bronze_df(spark, make_bronze_row(1), make_bronze_row(2)),
            CONFIG,
            warehouse,
        )
    assert not list_data_files(warehouse.path)


def test_quarantine_export_is_partitioned_by_vendor(spark, warehouse):
    def export_and_read_reasons(*rows: dict) -> dict[str, list[str]]:
        publish.export_rejected_records(
            make_bronze_df(spark, *rows),
            empty_dataframe(spark, PAYLOAD),
            CONFIG,
            warehouse,
        )
        lines = {
            file.parent.name: file.read_text().splitlines()
            for file in list_data_files(warehouse.path)
        }
        return {
            partition: [json.loads(line)["reason"] for line in lines[partition]]
            for partition in lines
        }

    inactive_row = make_bronze_row(1, is_active_raw="N")
    invalid_dob_row = make_bronze_row(1, source_vendor="pipe")
    assert export_and_read_reasons(inactive_row, invalid_dob_row) == {
        "source_vendor=comma": ["INACTIVE"],
        "source_vendor=pipe": ["INVALID_DOB"],
    }
    assert export_and_read_reasons(
        inactive_row, invalid_dob_row | {"dob_raw": "5/6/1980"}
    ) == {"source_vendor=comma": ["INACTIVE"]}


def test_roster_export_preserves_line_order_per_employer(
    spark, warehouse, set_conf, small_groups_are_hot
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sizes = {"G1": 5, "G2": 200, "G3": 1}
    employers = [employer for employer, size in sizes.items() for _ in range(size)]
    rows = (
        make_bronze_row(i, group_id_raw=employer, first_name_raw=f"N{i}")
        for i, employer in enumerate(employers)
    )
    publish.export_rosters(make_bronze_df(spark, *rows), CONFIG, warehouse)

    files = sorted(list_data_files(warehouse.path))
    lines = [
        line for file in files for line in csv.DictReader(file.read_text().splitlines())
    ]
    expected = [
        (employer, str(i + 1)) for employer, size in sizes.items() for i in range(size)
    ]
    assert (
        len(files) > 1
        and [(line["employer"], line["line_no"]) for line in lines] == expected
    )


def test_incremental_merge_handles_out_of_order_runs(spark, warehouse):
    newer_df = make_bronze_df(spark, make_bronze_row(1, load_run_id="r2"))
    older_df = make_bronze_df(
        spark,
        make_bronze_row(1, city="Ash"),
        make_bronze_row(2, first_name_raw="Bo", city="Birch"),
    )
    for bronze_df, pending_run_ids in ((newer_df, ["r2"]), (older_df, ["r1"])):
        publish.publish_unified(bronze_df, CONFIG, warehouse)
        assert (
            publish.merge_unified(Warehouse(spark, warehouse.path)) == pending_run_ids
        )
    assert publish.merge_unified(warehouse) == []
    members_df = publish.current_members(warehouse, "r2")
    assert values(
        members_df, "city", "first_run_id", "load_run_id", "is_current", by="first_name"
    ) == [
        (None, "r1", "r2", True),
        ("Birch", "r1", "r1", False),
    ]


def test_republished_run_is_merged_again(spark, warehouse):
    for city in ("Birch", "Ash"):
        publish.publish_unified(
            make_bronze_df(spark, make_bronze_row(1, city=city)), CONFIG, warehouse
        )
        assert publish.merge_unified(warehouse) == ["r1"]
        assert values(warehouse.members.read(), "city", by="city") == [city]
