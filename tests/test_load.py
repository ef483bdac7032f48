"""Tests that loads can be rerun, interrupted and resumed without losing or duplicating rows."""

from dataclasses import dataclass, field

import pytest

from rosterforge.config import Run
from rosterforge.errors import ConfigError, IntegrityError
from rosterforge.plans.audit import latest_run_id, validate_warehouse
from rosterforge.plans.load import (
    Load,
    ingest_feeds,
    load_folder,
    run_load,
    store_silver,
)
from rosterforge.plans.publish import deliver_folder
from rosterforge.queries.layers import layer_counts
from rosterforge.schemas import BRONZE
from tests.support import (
    CONFIG,
    RUN,
    make_csv,
    list_data_files,
    make_delivery,
    landed,
    make_load,
    values,
    write_files,
)

STAGES = ["manifest", "bronze", "payloads", "silver"]
EARLIER_RUN = Run.named("20241202T060000Z_00000000")
FILES = (
    landed("comma.csv", make_csv("Ada", "Bo", "Bo")),
    landed("pipe.txt", "first|born\nCy|5/6/1980\n"),
    landed("book.xlsx", b"a damaged workbook, made up for the test"),
)


class SimulatedClusterFailure(Exception):
    """Raised to simulate a cluster failure during a load."""


@dataclass
class InstrumentedLoad(Load):
    """A load that records the stages it runs and fails before the `stop_at` stage."""

    stop_at: str | None = None
    stages: list[str] = field(default_factory=list)

    def __post_init__(self):
        for stage in STAGES:
            setattr(self, f"write_{stage}", lambda stage=stage: self._write(stage))

    def _write(self, stage: str) -> None:
        if stage == self.stop_at:
            raise SimulatedClusterFailure
        self.stages.append(stage)
        getattr(Load, f"write_{stage}")(self)


def make_instrumented_load(
    warehouse, *files: dict, stop_at: str | None = None
) -> InstrumentedLoad:
    return InstrumentedLoad(
        make_delivery(warehouse.spark, *files), CONFIG, warehouse, RUN, stop_at=stop_at
    )


def collect_vendor_summary(summary_df) -> list[tuple]:
    return values(
        summary_df,
        "source_vendor",
        "files_failed",
        "joined_rows",
        "passed",
        by="source_vendor",
    )


def test_load_folder_creates_new_run(spark, tmp_path, warehouse):
    folder = write_files(tmp_path / "input", {"comma.csv": "first\nAlice\nBob"})
    summary_df = load_folder(spark, folder, warehouse.path, CONFIG.only("csv", "txt"))
    assert collect_vendor_summary(summary_df) == [
        ("comma", 0, 2, True),
        ("pipe", 1, 0, False),
    ]
    assert values(
        warehouse.silver.read(latest_run_id(warehouse)), "first_name_norm"
    ) == ["alice", "bob"]
    assert warehouse.bronze.read().columns == BRONZE.names


def test_rerun_overwrites_only_its_own_partitions(warehouse):
    make_load(warehouse, *FILES, run=EARLIER_RUN).execute()
    earlier_files = {
        file for file in list_data_files(warehouse.path) if EARLIER_RUN.id in str(file)
    }
    make_load(warehouse, *FILES).execute()
    summary_df = run_load(make_load(warehouse, landed("comma.csv", make_csv("Di"))))

    assert collect_vendor_summary(summary_df) == [("comma", 0, 1, True)]
    assert earlier_files <= list_data_files(warehouse.path)
    report = values(
        validate_warehouse(warehouse),
        "raw_rows",
        "passed",
        "is_latest",
        by="load_run_id",
    )
    assert report == [(4, True, False), (1, True, True)]


@pytest.mark.parametrize("job", [load_folder, deliver_folder])
def test_missing_input_leaves_existing_run_unchanged(spark, tmp_path, warehouse, job):
    ingest_feeds(make_load(warehouse, *FILES))
    files_before = list_data_files(warehouse.path)
    for folder in (
        str(tmp_path / "mistyped"),
        write_files(tmp_path / "other", {"notes.txt": "hello"}),
    ):
        with pytest.raises(ConfigError):
            job(spark, folder, warehouse.path, CONFIG, RUN.id)
    assert list_data_files(warehouse.path) == files_before


def test_resume_after_each_failure_runs_every_stage_exactly_once(warehouse):
    completed_stages = []
    for stop_at in STAGES:
        attempt = make_instrumented_load(warehouse, *FILES, stop_at=stop_at)
        with pytest.raises(SimulatedClusterFailure):
            attempt.execute(resume=True)
        completed_stages += attempt.stages
    final_attempt = make_instrumented_load(warehouse, *FILES)
    summary_df = run_load(final_attempt, resume=True)
    assert completed_stages + final_attempt.stages == STAGES
    assert collect_vendor_summary(summary_df) == [
        ("book", 1, 0, False),
        ("comma", 0, 3, True),
        ("pipe", 0, 1, True),
    ]


def test_resume_discards_stale_output_when_input_files_change(warehouse):
    make_load(warehouse, *FILES).execute()
    corrected_file = landed("comma.csv", make_csv("Di", "Ed", "Flo"))
    with pytest.raises(SimulatedClusterFailure):
        make_instrumented_load(
            warehouse, corrected_file, *FILES[1:], stop_at="payloads"
        ).execute(resume=True)
    resumed_load = make_instrumented_load(warehouse, corrected_file, *FILES[1:])
    resumed_load.execute(resume=True)
    assert resumed_load.stages == ["payloads", "silver"]
    assert sorted(values(warehouse.silver.read(), "first_name_norm")) == [
        "cy",
        "di",
        "ed",
        "flo",
    ]


def test_resume_reruns_all_stages_when_config_changes(warehouse):
    make_load(
        warehouse, *FILES, config=CONFIG.with_common_codes({"self": "employee"})
    ).execute()
    resumed_load = make_instrumented_load(warehouse, *FILES)
    resumed_load.execute(resume=True)
    assert resumed_load.stages == STAGES
    assert warehouse.configs.latest() == CONFIG


def test_missing_payload_fails_validation(warehouse):
    job = make_load(warehouse, *FILES)
    job.execute()
    warehouse.payloads.replace_partitions(
        warehouse.payloads.read().filter("source_row != 2")
    )
    with pytest.raises(IntegrityError, match="'payload_rows': 2"):
        job.validate()
    assert values(
        validate_warehouse(warehouse, RUN.id), "passed", by="load_run_id"
    ) == [False]


def test_layer_counts_reflect_missing_silver_row(spark, warehouse):
    make_load(warehouse, FILES[0]).execute()
    warehouse.silver.replace_partitions(
        warehouse.silver.read().filter("source_row != 2")
    )
    (counts,) = layer_counts(spark, warehouse.path).collect()
    assert (counts.bronze_records, counts.silver_rows) == (3, 2)


def test_ingest_and_store_silver_return_row_counts_scoped_to_run(warehouse):
    assert ingest_feeds(make_load(warehouse)) == {}
    assert ingest_feeds(make_load(warehouse, *FILES)) == {"comma": 3, "pipe": 1}
    ingest_feeds(make_load(warehouse, FILES[1], run=EARLIER_RUN))
    bronze_df = warehouse.bronze.read()
    assert store_silver(bronze_df, CONFIG, warehouse, "unknown") == 0
    assert store_silver(bronze_df, CONFIG, warehouse, RUN.id) == 4
    assert (
        store_silver(bronze_df, CONFIG, warehouse)
        == warehouse.silver.read().count()
        == 5
    )


def test_empty_warehouse_returns_empty_report(warehouse):
    assert latest_run_id(warehouse) is None
    assert validate_warehouse(warehouse).isEmpty()
