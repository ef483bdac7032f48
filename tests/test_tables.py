"""Tests for table sinks: round trips, selective overwrites and recovery from failed writes."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rosterforge.config import Run
from rosterforge.schemas import LONG, MANIFEST, TEXT, table
from rosterforge.sinks.manifests import ManifestStore
from rosterforge.sinks.run_table import RunTable
from rosterforge.sinks.upsert_table import UpsertTable, keep_latest_by
from tests.support import (
    RUN,
    assert_same_rows,
    list_data_files,
    with_task_failure,
    make_df,
    fail_on_nth_move,
    values,
)

SCHEMA = table(value=TEXT, load_run_id=TEXT, source_vendor=TEXT, n=LONG)
EDGE_CASE_STRINGS = [None, "", " ", ' "q",\r\n\\', "é\n", "null", "007"]


def make_test_df(spark, *rows: tuple):
    return make_df(
        spark, [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )


@pytest.fixture
def runs(spark, tmp_path) -> RunTable:
    run_table = RunTable(spark, str(tmp_path / "table"), SCHEMA, ["source_vendor"])
    run_table.replace_partitions(
        make_test_df(
            spark, ("a", "r1", "x", 1), ("b", "r1", "y", 2), ("c", "r2", "x", 3)
        )
    )
    return run_table


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_values_and_run_ids_round_trip(spark, tmp_path, file_format):
    run_table = RunTable(
        spark, str(tmp_path / "table"), SCHEMA, ["source_vendor"], file_format
    )
    run_ids = sorted(["007", "7", "../a=b c", "é%41[x]", "2024-01-01", ""])
    rows = [
        (value, run_id, run_id, n)
        for run_id in run_ids
        for n, value in enumerate(EDGE_CASE_STRINGS)
    ]
    run_table.replace_partitions(make_test_df(spark, *rows))
    assert run_table.run_ids() == run_ids
    assert_same_rows(run_table.read(), make_test_df(spark, *rows))
    assert all(
        values(run_table.read(run_id), "value", by="n") == EDGE_CASE_STRINGS
        for run_id in run_ids
    )


def test_missing_table_and_unknown_run_read_as_empty(spark, tmp_path, runs):
    assert runs.read("r3").isEmpty()
    missing_table = RunTable(spark, str(tmp_path / "absent"), SCHEMA)
    assert (
        missing_table.read().isEmpty()
        and missing_table.read().dtypes == runs.read().dtypes
    )
    missing_table.create()
    assert (
        missing_table.read().isEmpty()
        and missing_table.read().dtypes == runs.read().dtypes
    )


def test_reading_run_scans_only_its_partition(runs):
    assert {Path(file).parts[-3] for file in runs.read("r1").inputFiles()} == {
        "load_run_id=r1"
    }


def test_replace_runs_fully_overwrites_only_target_runs(spark, runs):
    other_run_files = list_data_files(f"{runs.path}/load_run_id=r2")
    replacement_df = make_test_df(spark, ("d", "r1", "x", 4), ("e", "r3", "x", 5))
    assert values(
        runs.replace_runs(replacement_df, source=replacement_df), "value", by="n"
    ) == ["d", "e"]
    assert values(runs.read(), "value", by="n") == ["c", "d", "e"]
    runs.replace_runs(replacement_df.limit(0), source=replacement_df)
    assert list_data_files(runs.path) == other_run_files


def test_failed_partition_overwrite_loses_no_data(runs):
    with pytest.raises(Exception, match="stopped"):
        runs.replace_partitions(with_task_failure(runs.read()))
    runs.replace_partitions(
        runs.read().filter("source_vendor = 'x'").withColumn("value", F.upper("value"))
    )
    assert values(runs.read(), "value", by="n") == ["A", "b", "C"]


def test_failed_rerun_leaves_run_unchanged(runs):
    files_before = list_data_files(runs.path)
    with pytest.raises(Exception, match="stopped"):
        runs.replace_run("r1", with_task_failure(runs.read("r1")))
    assert list_data_files(runs.path) == files_before


@pytest.mark.parametrize(
    ("move", "expected"), [(1, "abc"), (2, "abc"), (3, "Abc"), (4, "Abc")]
)
def test_interrupted_commit_is_atomic_per_partition(runs, monkeypatch, move, expected):
    def overwrite_with_uppercase() -> None:
        runs.replace_partitions(runs.read("r1").withColumn("value", F.upper("value")))

    fail_on_nth_move(monkeypatch, move)
    with pytest.raises(OSError, match="stopped"):
        overwrite_with_uppercase()
    assert values(runs.read(), "value", by="n") == list(expected)
    overwrite_with_uppercase()
    assert values(runs.read(), "value", by="n") == ["A", "B", "c"]


def test_interrupted_run_swap_preserves_previous_data(spark, runs, monkeypatch):
    fail_on_nth_move(monkeypatch, 2)
    with pytest.raises(OSError, match="stopped"):
        runs.replace_run("r1", make_test_df(spark, ("lost", "r1", "x", 9)))
    assert values(runs.read("r1"), "value", by="n") == ["a", "b"]
    assert runs.run_ids() == ["r1", "r2"] and not runs.superseded()
    runs.append(make_test_df(spark, ("d", "r1", "x", 4)))
    assert values(runs.read(), "value", by="n") == ["a", "b", "c", "d"]


def test_upserts_are_idempotent_and_compacted_into_snapshots(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), SCHEMA, keep_latest_by("n"), max_deltas=2
    )
    for step in range(1, 5):
        updates_df = make_test_df(
            spark, (f"v{step}", "r", "x", 0), ("new", "r", "x", step)
        )
        assert upsert_table.upsert(f"step/{step}", updates_df)
        assert (
            values(upsert_table.read(), "value", by="n")
            == [f"v{step}"] + ["new"] * step
        )
    assert not upsert_table.upsert(
        "step/1", make_test_df(spark, ("again", "r", "x", 0))
    )
    assert values(upsert_table.read(), "value", by="n")[0] == "v4"
    assert len(upsert_table.superseded()) == 2


@pytest.mark.parametrize("next_change", ["second", "another"])
def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path, next_change):
    upsert_table = UpsertTable(spark, str(tmp_path), SCHEMA, keep_latest_by("n"))
    upsert_table.upsert("first", make_test_df(spark, ("a", "r", "x", 1)))
    upsert_table.upsert(
        "second", make_test_df(spark, ("lost", "r", "x", 1), ("lost", "r", "x", 9))
    )
    # Simulate a crash after the data files are written but before they are committed.
    next(tmp_path.glob("*second/_SUCCESS")).unlink()
    assert values(upsert_table.read(), "value", by="n") == ["a"]
    upsert_table.upsert(next_change, make_test_df(spark, ("b", "r", "x", 2)))
    upsert_table.upsert("last", make_test_df(spark, ("c", "r", "x", 3)))
    assert values(upsert_table.read(), "value", by="n") == ["a", "b", "c"]


@pytest.mark.parametrize(("page_files", "documents"), [(100, 1), (10, 3), (1, 30)])
def test_manifest_is_paginated_json_with_nested_entries(
    spark, tmp_path, page_files, documents
):
    store = ManifestStore(spark, str(tmp_path), page_files)
    manifest_df = make_df(
        spark,
        [{"load_run_id": RUN.id, "source_file": f"f{n}"} for n in range(30)],
        MANIFEST,
    )
    store.write(manifest_df, RUN, "input")
    store.write(manifest_df.limit(1), Run.named("later"), "input")

    files = list_data_files(tmp_path / f"run_{RUN.id}")
    pages = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    keys = [
        "load_run_id",
        "ingested_at_utc",
        "input_dir",
        "file_count",
        "page",
        "pages",
        "files",
    ]
    assert all(
        (list(page), page["file_count"], page["pages"]) == (keys, 30, documents)
        for page in pages
    )
    assert sorted(page["page"] for page in pages) == list(range(1, documents + 1))
    assert all(entry["error"] is None for page in pages for entry in page["files"])
    assert_same_rows(store.read(RUN.id), manifest_df)
    assert values(store.read(), "load_run_id", by="source_file") == ["later"]


def test_interrupted_manifest_overwrite_preserves_previous_manifest(
    spark, tmp_path, monkeypatch
):
    store = ManifestStore(spark, str(tmp_path))
    manifest_df = make_df(
        spark, [{"load_run_id": RUN.id, "source_file": "f"}], MANIFEST
    )
    store.write(manifest_df, RUN, "input")
    fail_on_nth_move(monkeypatch, 4)
    with pytest.raises(OSError, match="stopped"):
        store.write(manifest_df.limit(0), RUN, "input")
    assert_same_rows(store.read(RUN.id), manifest_df)
    assert_same_rows(store.read_all(), manifest_df)
