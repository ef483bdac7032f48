"""Tests that streams match batch results after each micro-batch, despite reordering, restarts and replays."""

from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from rosterforge.config import DEFAULT_POLICY
from rosterforge.queries import sql
from rosterforge.schemas import BRONZE, LANDED_FILES, PAYLOAD
from rosterforge.sinks.formats import stream_reader
from rosterforge.sources.tables import TABLE_SCHEMAS, InputTables
from rosterforge.streaming import follow, ingest, layers, monitors
from tests.support import (
    CONFIG,
    RUN,
    make_arrow_table,
    assert_same_rows,
    make_bronze_df,
    make_csv,
    list_data_files,
    landed,
    make_bronze_row,
    read_table,
    run_sql,
    fail_on_nth_move,
    values,
    write_files,
    write_tables,
)

# Job factories keyed by reference SQL name. Each takes bronze and payload streams, a config and a directory.
JOBS = {
    "silver_rows": lambda bronze_df, _, *args: layers.maintain_silver(bronze_df, *args),
    "stream_unified": lambda bronze_df, _, *args: layers.maintain_unified(
        bronze_df, *args
    ),
    "stream_scorecard": lambda bronze_df, _, *args: monitors.hourly_scorecard(
        bronze_df, *args
    ),
    "stream_current_coverage": lambda bronze_df, _, *args: monitors.track_current_coverage(
        bronze_df, *args
    ),
    "stream_dedupe": lambda bronze_df, payloads_df, _, job_dir: monitors.register_source_rows(
        bronze_df, job_dir
    ),
    "stream_lineage_join": lambda bronze_df, payloads_df, _, job_dir: monitors.reconcile_payloads(
        bronze_df, payloads_df, job_dir
    ),
}


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash between writing a micro-batch and committing it, so it is replayed on restart."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


class IncrementalSource:
    """A streaming file source that receives each batch of rows as a new Parquet file."""

    def __init__(self, folder: Path, schema):
        self.folder = folder
        self.schema = schema
        self.rows = []
        folder.mkdir()

    def add(self, rows: list[dict]) -> None:
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.folder / f"{len(self.rows)}.parquet",
        )
        self.rows += rows

    def stream(self, spark):
        return stream_reader(spark, self.schema).load(str(self.folder))


@pytest.fixture(autouse=True)
def few_state_partitions(set_conf):
    set_conf({"spark.sql.shuffle.partitions": 2})


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_reference_sql_after_each_restart(
    spark, hostile_dir, tmp_path, name
):
    config = InputTables(spark, hostile_dir).config
    inputs = {table: read_table(hostile_dir, table) for table in TABLE_SCHEMAS}
    Random(3).shuffle(inputs["raw_staging"])
    bronze_source = IncrementalSource(tmp_path / "rows", BRONZE)
    payload_source = IncrementalSource(tmp_path / "payloads", PAYLOAD)
    for batch_index in range(2):
        bronze_source.add(inputs["raw_staging"][batch_index::2])
        payload_source.add(inputs["raw_staging_payload"][batch_index::2])
        job = JOBS[name](
            bronze_source.stream(spark),
            payload_source.stream(spark),
            config,
            str(tmp_path / "job"),
        )
        actual_df = job.catch_up().drop("cleaned_at")
        write_tables(
            tmp_path,
            **inputs
            | {
                "raw_staging": bronze_source.rows,
                "raw_staging_payload": payload_source.rows,
            },
        )
        assert_same_rows(actual_df, run_sql(tmp_path, sql.build_statement(name)))
        delete_last_commit(tmp_path / "job")


@pytest.mark.parametrize(
    "name", ["silver_rows", "stream_unified", "stream_lineage_join"]
)
def test_micro_batch_does_not_read_files_from_other_runs(spark, tmp_path, name):
    bronze_source = IncrementalSource(tmp_path / "rows", BRONZE)
    payload_source = IncrementalSource(tmp_path / "payloads", PAYLOAD)
    for run_id in ("r1", "r2"):
        for file in list_data_files(tmp_path / "job"):
            file.write_bytes(b"damaged on purpose, so that opening it fails")
        bronze_source.add([make_bronze_row(1, load_run_id=run_id)])
        JOBS[name](
            bronze_source.stream(spark),
            payload_source.stream(spark),
            CONFIG,
            str(tmp_path / "job"),
        ).catch_up()
    assert list_data_files(tmp_path / "job" / "table" / "load_run_id=r2")


def test_multi_file_table_can_be_streamed(spark, tmp_path):
    bronze_source = IncrementalSource(tmp_path / "raw_staging.parquet", BRONZE)
    bronze_source.add([make_bronze_row(1, load_run_id="r2")])
    bronze_source.add([make_bronze_row(1), make_bronze_row(2)])
    stream_df = InputTables(spark, str(tmp_path)).stream("raw_staging")
    job = monitors.register_source_rows(stream_df, str(tmp_path / "job"))
    assert values(
        job.catch_up(), "first_run_id", "run_count", by="record_hash_raw"
    ) == [("r1", 2), ("r1", 1)]


def test_late_arriving_rows_update_earlier_results(spark, tmp_path):
    bronze_source = IncrementalSource(tmp_path / "rows", BRONZE)

    def ingest_and_get_plans(*new_rows: dict) -> list[tuple]:
        bronze_source.add(list(new_rows))
        members_df = layers.maintain_unified(
            bronze_source.stream(spark), CONFIG, str(tmp_path / "job")
        ).catch_up()
        return values(members_df, "medical_plan_id", "dental_plan_id", by="first_name")

    bo_fields = {"first_name_raw": "Bo", "dob_raw": "5/6/1980", "plan_id": "B1"}
    dental_row = make_bronze_row(9, plan_type="dental", plan_id="D1")
    assert ingest_and_get_plans(
        dental_row, make_bronze_row(1, source_vendor="pipe", **bo_fields)
    ) == [("B1", None)]
    assert ingest_and_get_plans(make_bronze_row(5, plan_id="M5")) == [
        ("M5", "D1"),
        ("B1", None),
    ]
    # A record earlier in source order replaces Ada's plan; another makes Bo's only record a duplicate.
    assert ingest_and_get_plans(
        make_bronze_row(2, plan_id="M2"), make_bronze_row(3, **bo_fields)
    ) == [("M2", "D1")]


def test_landing_files_are_ingested_exactly_once(warehouse, tmp_path):
    def write_and_ingest(files: dict) -> list[str]:
        landing_dir = write_files(tmp_path / "in box", files)
        job = ingest.ingest_folder(
            landing_dir, CONFIG, RUN, warehouse, whole_file_bytes=50
        )
        return values(
            job.catch_up(), "first_name_raw", by=["source_file", "source_row"]
        )

    assert write_and_ingest({"comma_0.csv": ""}) == []
    assert write_and_ingest(
        {"comma_1.csv": make_csv("Ada", "Bo"), "book.xlsx": "made-up damage"}
    ) == ["Ada", "Bo"]
    late_files = {
        "late/_new/comma_1.csv": make_csv("Ada", "Bo"),
        "json.jsonl": '{"name": {"first": "Cy"}}',
    }
    assert (
        write_and_ingest(late_files)
        == write_and_ingest({})
        == ["Ada", "Bo", "Cy", "Ada", "Bo"]
    )

    assert warehouse.payloads.read().count() == warehouse.silver.read().count() == 5
    entries = values(
        warehouse.manifests.read(RUN.id), "failure", "row_count_read", by="source_file"
    )
    assert entries == [("unreadable", 0), ("empty", 0), (None, 2), (None, 1), (None, 2)]


def test_landed_files_table_is_ingested_exactly_once_after_failure_between_writes(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_ingest() -> None:
        ingest.ingest_files(
            files_source.stream(spark), CONFIG, RUN, warehouse, DEFAULT_POLICY
        ).catch_up()

    files_source = IncrementalSource(tmp_path / "files", LANDED_FILES)
    files_source.add([landed("comma_2.csv", make_csv("Ada"))])
    # Fail after writing payloads and bronze, but before silver and the manifest.
    fail_on_nth_move(monkeypatch, 3)
    with pytest.raises(Exception, match="stopped"):
        run_ingest()

    files_source.add([landed("comma_1.csv", make_csv("Ada"))])
    run_ingest()
    for layer_df in warehouse.layers():
        assert values(layer_df, "source_file", by="source_file") == [
            "comma_1.csv",
            "comma_2.csv",
        ]
    assert values(warehouse.unified.read(), "source_lineage", by="dob") == [
        "comma:comma_1.csv:1"
    ]


def test_active_stream_picks_up_new_warehouse_runs(spark, warehouse, tmp_path):
    job = layers.maintain_silver(
        warehouse.bronze.stream(), CONFIG, str(tmp_path / "job")
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        warehouse.bronze.replace_run("007", make_bronze_df(spark, make_bronze_row(1)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.read(), "load_run_id", "source_vendor", "first_name_norm") == [
        ("007", "comma", "ada")
    ]


def test_rerun_replaces_stale_rows_without_affecting_other_runs(spark, warehouse):
    silver_job = follow.sync_silver(warehouse, CONFIG)
    unified_job = follow.sync_unified(warehouse, CONFIG)
    warehouse.bronze.replace_run("r0", make_bronze_df(spark, make_bronze_row(1)))
    other_run_files = set()
    for name in ("Wrong", "Right"):
        warehouse.bronze.replace_run(
            "r1", make_bronze_df(spark, make_bronze_row(1, first_name_raw=name))
        )
        assert values(silver_job.catch_up(), "first_name_raw", by="load_run_id") == [
            "Ada",
            name,
        ]
        assert values(unified_job.catch_up(), "first_name", by="load_run_id") == [
            "Ada",
            name,
        ]
        other_run_files = other_run_files or {
            file for file in list_data_files(warehouse.path) if "=r0" in str(file)
        }
    assert other_run_files <= list_data_files(warehouse.path)


def test_active_monitor_resets_state_after_rerun(spark, warehouse, tmp_path):
    build_monitor = partial(
        monitors.hourly_scorecard, warehouse.bronze.stream(), CONFIG
    )
    job = follow.sync_monitor(warehouse, build_monitor, str(tmp_path / "job"))
    warehouse.bronze.replace_run(
        "r1", make_bronze_df(spark, make_bronze_row(1), make_bronze_row(2))
    )
    assert job.catch_up().first().total == 2
    warehouse.bronze.replace_run("r1", make_bronze_df(spark, make_bronze_row(1)))
    query = job.start("1 hour")
    try:
        while not query.lastProgress:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert job.read().first().total == 1
