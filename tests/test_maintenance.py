"""Tests that maintenance jobs update tables in place and are idempotent."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rosterforge.config import Run
from rosterforge.errors import ConfigError
from rosterforge.operators.constraints import BRONZE_CONSTRAINTS, enforce_constraints
from rosterforge.operators.silver import to_silver
from rosterforge.plans import maintenance, publish
from rosterforge.queries import layers, sql
from rosterforge.schemas import BRONZE, FILE_KEY
from rosterforge.sinks.warehouse import Warehouse
from rosterforge.sources.tables import TABLE_SCHEMAS
from tests.support import (
    CODES,
    CONFIG,
    assert_same_rows,
    make_bronze_df,
    make_csv,
    list_data_files,
    collect_dicts,
    landed,
    make_load,
    make_bronze_row,
    read_table,
    run_sql,
    total_shuffle_bytes,
    fail_on_nth_move,
    values,
    write_tables,
)
from tests.workbooks import make_sheet, make_workbook

SCHEMA_DRIFT_FILE = landed(
    "comma.csv", "first,rel,postcode,contact pref\nAda,E,02134,mail\nBo,self,,\n"
)


def test_replay_upserts_rows_and_preserves_rows_without_payload(spark, warehouse):
    job = make_load(warehouse, SCHEMA_DRIFT_FILE)
    job.write_payloads()
    no_payload_df = make_bronze_df(spark, make_bronze_row(3, zip="99999"))
    existing_df = (
        job.staged.select(*BRONZE.names).filter("source_row = 1").union(no_payload_df)
    )
    warehouse.bronze.replace_partitions(existing_df)

    def replay():
        config = CONFIG.with_fallbacks({"zip": ("postcode",)})
        bronze_df = warehouse.bronze.read()
        payloads_df = warehouse.payloads.read()
        return maintenance.replay_bronze(
            bronze_df, payloads_df, config, warehouse.bronze
        )

    assert sorted(
        values(replay(), "source_row", "column_name", "old_value", "new_value")
    ) == [
        (1, "zip", None, "02134"),
        (2, "first_name_raw", None, "Bo"),
        (2, "relationship_raw", None, "self"),
    ]
    replayed_rows = collect_dicts(warehouse.bronze.read())
    assert values(warehouse.bronze.read(), "zip") == ["02134", None, "99999"]
    enforce_constraints(warehouse.bronze.read(), BRONZE_CONSTRAINTS)
    assert replay().isEmpty()
    assert_same_rows(warehouse.bronze.read(), replayed_rows)


def test_promoted_field_is_backfilled_and_populated_in_later_runs(spark, warehouse):
    make_load(warehouse, SCHEMA_DRIFT_FILE, run=Run.named("r1")).write_bronze()
    rows_before = collect_dicts(warehouse.bronze.read())
    for _ in range(2):
        maintenance.promote_field(
            warehouse.bronze.read(), "contact pref", "contact", warehouse.bronze
        )
    assert_same_rows(warehouse.bronze.read().drop("contact"), rows_before)

    reopened = Warehouse(spark, warehouse.path)
    reopened.create_layers()
    make_load(reopened, SCHEMA_DRIFT_FILE, run=Run.named("r2")).write_bronze()
    assert reopened.bronze.read().columns == [*BRONZE.names, "contact"]
    assert values(reopened.bronze.read(), "contact") == ["mail", "mail", None, None]


@pytest.mark.parametrize("column", ["zip", "Zip", "a.b"])
def test_promote_field_rejects_conflicting_or_invalid_column_names(warehouse, column):
    with pytest.raises(ConfigError):
        maintenance.promote_field(
            warehouse.bronze.read(), "postcode", column, warehouse.bronze
        )


def test_restate_silver_updates_only_changed_rows(warehouse):
    make_load(warehouse, SCHEMA_DRIFT_FILE, landed("pipe.txt", "rel\nE\n")).execute()
    sort_columns = ["source_vendor", "source_row"]
    before = values(warehouse.silver.read(), "cleaned_at", by=sort_columns)
    other_vendor_files = {
        file for file in list_data_files(warehouse.silver.path) if "=pipe" in str(file)
    }
    config = CONFIG.with_common_codes({"self": "employee"})

    changes_df = maintenance.restate_silver(warehouse.silver, config)
    assert values(changes_df, "source_row", "old_relationship", "new_relationship") == [
        (2, "OTHER", "employee")
    ]
    after = values(warehouse.silver.read(), "cleaned_at", by=sort_columns)
    assert [new > old for new, old in zip(after, before, strict=True)] == [
        False,
        True,
        False,
    ]
    assert other_vendor_files and other_vendor_files <= list_data_files(
        warehouse.silver.path
    )
    expected_df = to_silver(warehouse.bronze.read(), config)
    assert_same_rows(
        warehouse.silver.read().drop("cleaned_at"), expected_df.drop("cleaned_at")
    )
    assert maintenance.restate_silver(warehouse.silver, config).isEmpty()


def test_deduplicates_bronze_by_lineage_key_not_content(spark, warehouse):
    records = [
        make_bronze_row(1),
        make_bronze_row(2),
        make_bronze_row(1, source_file="b.csv"),
    ]
    warehouse.bronze.replace_partitions(
        make_bronze_df(spark, *records, make_bronze_row(1), make_bronze_row(1))
    )
    for expected in ((5, 3, 2, 1), (3, 3, 0, 0)):
        (report,) = maintenance.deduplicate_bronze(
            warehouse.bronze.read(), warehouse.bronze
        ).collect()
        assert (
            report.rows_before,
            report.rows_after,
            report.rows_removed,
            report.files_affected,
        ) == expected
        assert_same_rows(warehouse.bronze.read(), make_bronze_df(spark, *records))


def test_onboarding_replaces_feed_and_reports_impact_on_other_vendors(warehouse):
    dental_workbook = make_workbook(
        {
            "members": make_sheet(
                *(line.split(",") for line in make_csv("Ada").splitlines())
            )
        }
    )
    job = make_load(
        warehouse,
        landed("book.xlsx", dental_workbook),
        landed("pipe.txt", make_csv("Ada").replace(",", ";")),
    )
    feed = replace(CONFIG.feed("pipe"), delimiter=";", dob_format="%Y-%m-%d")
    assert sorted(maintenance.onboard_vendor(job, feed, CODES).collect()) == [
        ("book", "ACCEPTED", 0, 1),
        ("book", "NO_MEDICAL", 1, 0),
        ("pipe", "ACCEPTED", 0, 1),
        ("pipe", "MISSING_REQUIRED", 1, 0),
    ]
    assert values(warehouse.silver.read(), "first_name_norm") == ["ada", "ada"]


def test_onboarding_rejects_mapping_to_unknown_column(warehouse):
    feed = replace(CONFIG.feed("pipe"), columns={"nickname": "first"})
    with pytest.raises(ConfigError, match="nickname"):
        maintenance.onboard_vendor(make_load(warehouse), feed, CODES)
    assert not list_data_files(warehouse.path)


def test_interrupted_retraction_completes_on_retry(spark, warehouse):
    files = (
        landed("comma_1.csv", make_csv("Ada", "Bo")),
        landed("comma_2.csv", make_csv("Ada")),
    )
    for run_id in ("r1", "r2"):
        make_load(warehouse, *files, run=Run.named(run_id)).execute()
    publish.publish_unified(warehouse.bronze.read(), CONFIG, warehouse)
    other_run_files = {
        file for file in list_data_files(warehouse.path) if "=r2" in str(file)
    }
    retractions_df = spark.createDataFrame([("r1", "comma", "comma_1.csv")], FILE_KEY)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        fail_on_nth_move(patch, 6)
        maintenance.retract_files(warehouse, retractions_df, CONFIG)
    assert [layer.count() for layer in warehouse.layers("r1")[1:]] == [3, 3, 1]
    assert maintenance.retract_files(warehouse, retractions_df, CONFIG).isEmpty()
    assert [layer.count() for layer in warehouse.layers("r1")[1:]] == [1, 1, 1]
    assert values(warehouse.unified.read("r1"), "source_lineage", by="dob") == [
        "comma:comma_2.csv:1"
    ]
    assert other_run_files <= list_data_files(warehouse.path)


def test_retraction_reports_member_changes(spark, data_dir, tmp_path):
    def get_members_by_key(folder) -> dict[tuple, dict]:
        rows = run_sql(folder, sql.build_statement("unify_members")).to_pylist()
        return {(row["load_run_id"], row["member_id_canonical"]): row for row in rows}

    def get_file_key(row: dict) -> tuple:
        return tuple(row[name] for name in FILE_KEY)

    reconciliation = run_sql(
        data_dir, sql.build_statement("reconcile_manifest")
    ).to_pylist()
    retracted_keys = {
        get_file_key(row)
        for row in reconciliation
        if row["verdict"] in ("unlisted", "failed_but_loaded")
    }
    tables = {name: read_table(data_dir, name) for name in TABLE_SCHEMAS}
    tables["raw_staging"] = [
        row for row in tables["raw_staging"] if get_file_key(row) not in retracted_keys
    ]
    old = get_members_by_key(data_dir)
    new = get_members_by_key(write_tables(tmp_path, **tables))
    changes = dict.fromkeys(old, "ended") | {
        key: "changed" if key in old else "added" for key in new
    }
    expected = [
        (
            *key,
            change,
            *(snapshot.get(key, {}).get("source_lineage") for snapshot in (old, new)),
        )
        for key, change in changes.items()
        if old.get(key) != new.get(key)
    ]
    assert sorted(layers.retract_files(spark, data_dir).collect()) == sorted(expected)


def make_large_records(spark, run_id):
    """Build 2,000 bronze member rows in eight partitions, with 2 MB of synthetic hexadecimal addresses."""
    address = F.concat(
        *(F.sha2(F.concat("id", F.lit(f"-{part}")), 512) for part in range(8))
    )
    overrides = {
        "load_run_id": run_id,
        "source_row": F.col("id"),
        "address_line1": address,
    }
    overrides["first_name_raw"] = F.concat(F.lit("Ada"), "id")
    columns = {
        name: F.lit(make_bronze_row(1).get(name)) for name in BRONZE.names
    } | overrides
    typed_columns = (
        columns[field.name].cast(field.dataType).alias(field.name) for field in BRONZE
    )
    return spark.range(2_000, numPartitions=8).select(*typed_columns)


def test_rows_clustered_by_run_are_written_compactly_without_shuffle(spark, warehouse):
    bronze_df = make_large_records(spark, F.floor(F.col("id") / 400))
    bytes_before = total_shuffle_bytes(spark)
    warehouse.bronze.replace_partitions(bronze_df, from_files=True)
    assert total_shuffle_bytes(spark) - bytes_before < 100_000
    assert (
        sum(file.stat().st_size for file in list_data_files(warehouse.path)) < 1_500_000
    )
    assert_same_rows(warehouse.bronze.read(), bronze_df)


def test_interleaved_runs_are_repartitioned_to_avoid_small_files(spark, warehouse):
    warehouse.bronze.replace_partitions(
        make_large_records(spark, F.col("id") % 10), from_files=True
    )
    assert len(list_data_files(warehouse.path)) == 10


def test_retraction_shuffles_unchanged_members_only_once(spark, warehouse):
    source_file = F.when(F.col("source_row") == 0, "wrong.csv").otherwise("a.csv")
    bronze_df = make_large_records(spark, F.lit("r1")).withColumn(
        "source_file", source_file
    )
    warehouse.bronze.replace_partitions(bronze_df)
    publish.publish_unified(bronze_df, CONFIG, warehouse)
    retractions_df = spark.createDataFrame([("r1", "comma", "wrong.csv")], FILE_KEY)
    bytes_before = total_shuffle_bytes(spark)
    (change,) = maintenance.retract_files(warehouse, retractions_df, CONFIG).collect()
    assert change[2:] == ("ended", "comma:wrong.csv:0", None)
    assert 2_000_000 < total_shuffle_bytes(spark) - bytes_before < 3_500_000


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    spark, warehouse
):
    assert maintenance.compact_files(warehouse.bronze).isEmpty()
    for row in (
        make_bronze_row(1),
        make_bronze_row(1),
        make_bronze_row(2),
        make_bronze_row(1, source_vendor="lone"),
    ):
        warehouse.bronze.append(make_bronze_df(spark, row))
    rows_before = collect_dicts(warehouse.bronze.read())
    files_before = {*warehouse.bronze.read().inputFiles()}

    report_df = maintenance.compact_files(warehouse.bronze)
    assert report_df.select("stored_rows", "files_before", "files_after").collect() == [
        (3, 3, 1)
    ]
    assert_same_rows(warehouse.bronze.read(), rows_before)
    (unchanged_file,) = files_before & {*warehouse.bronze.read().inputFiles()}
    assert "source_vendor=lone" in unchanged_file
    assert maintenance.compact_files(warehouse.bronze).isEmpty()
