"""End-to-end CLI tests, from input files and YAML feeds to stored tables. All people here are fictitious."""

import re

import pytest

from rosterforge import cli
from rosterforge.schemas import MATCH_REVIEWS
from rosterforge.sinks.warehouse import Warehouse
from tests.support import list_data_files, values, write_files

FEED_YAML = """
source_vendor: acme
plan_type: medical
provider: Acme Health
file_format: csv
dob_format: "%Y-%m-%d"
column_mapping:
  sub: subscriber_id_raw
  first: first_name_raw
  last: last_name_raw
  born: dob_raw
  rel: relationship_raw
  employer: group_id_raw
relationship_codes: {E: employee, D: dependent}
"""
MEMBERS_CSV = """sub,first,last,born,rel,employer,postcode
S1,Ada,Quill,1980-05-06,E,G1,02134
S1,Bo,Quill,1981-07-08,partner,G1,02134
S1,Cy,Quill,2010-09-10,D,G1,02134
"""
WAREHOUSE_ARGS = "--warehouse warehouse --feeds feeds"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that resolves paths under `tmp_path`, checks the exit code and returns stdout."""
    write_files(
        tmp_path, {"feeds/acme.yaml": FEED_YAML, "input/acme_20250101.csv": MEMBERS_CSV}
    )

    def run_command(command: str, status: int = 0) -> str:
        resolved = re.sub(
            "(--(?:input|warehouse|feeds|files|reviews|output)) ",
            rf"\1 {tmp_path}/",
            command,
        )
        assert cli.main(resolved.split()) == status
        return capsys.readouterr().out

    return run_command


def test_deliver_publishes_members_as_of_date(run, spark, warehouse):
    stdout = run(
        f"deliver --input input {WAREHOUSE_ARGS} --run-id r1 --as-of 2030-01-01 --format csv"
    )
    assert "UNKNOWN_RELATIONSHIP" in stdout
    members_df = Warehouse(spark, warehouse.path, "csv").unified.read("r1")
    assert values(members_df, "first_name", by="dob") == ["Ada", "Cy"]
    assert "1 runs merged" in run("merge --warehouse warehouse --format csv")
    for product, row_count in {
        "unified": 1,
        "rejections": 3,
        "quarantine": 2,
        "rosters": 1,
    }.items():
        assert f"{row_count} rows written" in run(
            f"publish {product} --warehouse warehouse"
        )


def test_validation_and_maintenance_commands_after_load(run, warehouse, tmp_path):
    write_files(tmp_path, {"input/acme_empty.csv": ""})
    assert "File without records: input/acme_empty.csv" in run(
        f"load --input input {WAREHOUSE_ARGS}"
    )
    assert re.search(r"Ada *\|ada", run("validate --warehouse warehouse"))
    assert re.search(
        r"partner *\|OTHER", run(f"audit {WAREHOUSE_ARGS} --output reports")
    )
    assert list_data_files(tmp_path / "reports" / "dob_review")

    write_files(
        tmp_path,
        {
            "feeds/shared.yaml": "acme: {partner: spouse}\nfallback_fields: {zip: postcode}"
        },
    )
    assert "spouse" in run(f"restate {WAREHOUSE_ARGS}")
    run("promote --warehouse warehouse --field postcode --column postcode_raw")
    run("repair --warehouse warehouse")
    assert run("compact --warehouse warehouse").count("files_after") == 3
    assert (
        values(warehouse.bronze.read(), "zip", "postcode_raw") == [(None, "02134")] * 3
    )
    assert "02134" in run(f"replay {WAREHOUSE_ARGS}")
    assert "3 silver rows" in run("silver --warehouse warehouse")
    assert values(warehouse.silver.read(), "relationship_norm") == [
        "employee",
        "spouse",
        "dependent",
    ]
    assert "3 rows stored" in run(f"stream coverage {WAREHOUSE_ARGS}")

    warehouse.silver.replace_partitions(
        warehouse.silver.read().filter("source_row = 1")
    )
    run("validate --warehouse warehouse --all-runs", status=1)


def test_builtin_queries_run_on_warehouse(run, warehouse):
    run(f"load --input input {WAREHOUSE_ARGS}")
    expected = {
        "reconcile_manifest": "|ok",
        "minors_aging_in": "2028-09-10",
        "payload_schema_history": "postcode",
        "stream_lineage_join": "matched",
    }
    for name, text in expected.items():
        assert text in run(f"query {name} --tables {warehouse.path}")


def test_onboard_counts_outcomes_with_and_without_vendor(run):
    assert re.search(
        r"ACCEPTED *\|0 *\|1",
        run(f"onboard --input input {WAREHOUSE_ARGS} --vendor acme"),
    )


def test_watched_files_produce_members_in_same_warehouse(
    run, spark, warehouse, tmp_path
):
    assert "3 rows stored" in run(f"watch --input input {WAREHOUSE_ARGS} --run-id r1")
    assert "3 silver rows" in run("silver --warehouse warehouse")
    run("validate --warehouse warehouse --run-id r1")
    assert "1 rows written" in run("publish unified --warehouse warehouse")
    assert re.search(r"true *\|1 *\|r1", run("release --warehouse warehouse"))

    spark.createDataFrame([], MATCH_REVIEWS).write.parquet(str(tmp_path / "reviews"))
    assert "new_outcome" in run("verdicts --warehouse warehouse --reviews reviews")
    warehouse.manifests.read().write.parquet(str(tmp_path / "wrong"))
    assert "ended" in run("retract --warehouse warehouse --files wrong")
    run("release --warehouse warehouse --run-id r1", status=1)


def test_builtin_query_prints_and_writes_result(run, sample_dir, tmp_path):
    assert "is_kept" in run(
        f"query status_matrix --tables {sample_dir} --output matrix"
    )
    assert list_data_files(tmp_path / "matrix")


def test_failures_exit_with_status_one(run, tmp_path):
    run("validate --warehouse warehouse")
    run("validate --warehouse warehouse --run-id r9", status=1)
    run("audit --warehouse warehouse", status=1)
    run("load --input input --warehouse warehouse --feeds nowhere", status=1)
    run(f"load --input input {WAREHOUSE_ARGS} --resume", status=1)
    run(f"load --input nowhere {WAREHOUSE_ARGS}", status=1)
    write_files(tmp_path, {"warehouse": "a file where the folder should be"})
    run(f"load --input input {WAREHOUSE_ARGS}", status=1)
