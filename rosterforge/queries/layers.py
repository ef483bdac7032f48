"""Queries that build, validate and maintain the warehouse layers for previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.operators import constraints, integrity, manifest, silver
from rosterforge.operators.bronze import extra_field
from rosterforge.operators.copies import distinct_records
from rosterforge.plans import load, maintenance, publish
from rosterforge.queries import defaults
from rosterforge.queries.defaults import new_warehouse
from rosterforge.scale.joins import union_by_name
from rosterforge.schemas import LINEAGE_KEY, RUN, VENDOR
from rosterforge.sinks.run_table import RunTable
from rosterforge.sinks.warehouse import Layers
from rosterforge.sources.tables import InputTables, WarehouseTables, open_tables


def write_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows unchanged to bronze, partitioned by run and vendor, and read them back."""
    return _stored_bronze(open_tables(spark, data_dir)).read()


def scan_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows to bronze and read back only the latest run's partition."""
    table = _stored_bronze(open_tables(spark, data_dir))
    return table.read(max(table.run_ids(), default=None))


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the records of all runs into the silver table and return it."""
    return _stored_silver(open_tables(spark, data_dir)).read()


def write_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table and return row counts per run and vendor."""
    return (
        build_silver(spark, data_dir)
        .groupBy(RUN, VENDOR)
        .agg(F.count("*").alias("rows_written"))
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw names with their case-folded, alphanumeric forms."""
    records = distinct_records(
        open_tables(spark, data_dir).bronze, "first_name_raw", "last_name_raw"
    )
    return silver.normalize_names(records)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw birth date and the date parsed using the vendor's format."""
    tables = open_tables(spark, data_dir)
    return silver.normalize_dates(
        distinct_records(tables.bronze, "dob_raw"), tables.config
    )


def normalize_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw relationship code and its normalized value from the vendor's mapping."""
    tables = open_tables(spark, data_dir)
    return silver.normalize_relationships(
        distinct_records(tables.bronze, "relationship_raw"), tables.config
    )


def validate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the bronze, payload and silver tables contain the same rows for each run."""
    tables = open_tables(spark, data_dir)
    return integrity.validate_runs(
        tables.bronze, tables.payloads, _silver_layer(tables)
    )


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in each layer by run and vendor to trace validation failures to a vendor."""
    tables = open_tables(spark, data_dir)
    return integrity.layer_counts(
        tables.bronze, tables.payloads, _silver_layer(tables), by=(RUN, VENDOR)
    )


def publish_validated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the runs whose manifest and layers reconcile, and report per run which one is served."""
    tables = open_tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    load.store_silver(tables.bronze, tables.config, warehouse)
    layers = Layers(
        tables.read("manifest_entries"),
        tables.bronze,
        tables.payloads,
        warehouse.silver.read(),
    )
    return publish.publish_validated_runs(layers, tables.config, warehouse)


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum run ID in bronze."""
    return integrity.latest_run(open_tables(spark, data_dir).bronze)


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each constraint declared on the bronze, payload and silver tables."""
    tables = open_tables(spark, data_dir)
    layers = (
        (tables.bronze, constraints.BRONZE_CONSTRAINTS),
        (tables.payloads, constraints.PAYLOAD_CONSTRAINTS),
        (
            silver.build_silver(tables.bronze, tables.config),
            constraints.SILVER_CONSTRAINTS,
        ),
    )
    return union_by_name(
        constraints.check_constraints(df, contract) for df, contract in layers
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows, records and files per run and vendor, with totals."""
    return integrity.ingest_counts(open_tables(spark, data_dir).bronze)


def lineage_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze records with their payloads for each loaded file."""
    tables = open_tables(spark, data_dir)
    return integrity.lineage_completeness(tables.bronze, tables.payloads)


def verify_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each first name extracted from the nested JSON feed with the value in its payload."""
    tables = open_tables(spark, data_dir)
    fields = {defaults.JSON_VENDOR: "name.first"}
    checks = integrity.verify_extraction(
        tables.bronze, tables.payloads, "first_name_raw", fields
    )
    return checks.withColumnRenamed("payload_value", "payload_first_name")


def reconcile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile manifests with bronze to find partial, duplicate, failed-but-loaded and unlisted files."""
    tables = open_tables(spark, data_dir)
    return manifest.reconcile_manifest(tables.read("manifest_entries"), tables.bronze)


def replay_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze from the payloads with fallbacks for renamed fields, and return the changed values."""
    tables = open_tables(spark, data_dir)
    config = tables.config.with_fallbacks(defaults.RENAMED_FIELDS)
    return maintenance.replay_bronze(
        tables.bronze, tables.payloads, config, new_warehouse(spark).bronze
    )


def evolve_bronze_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze with a new contact preference column, and return its values with a `was_sent` flag."""
    field = defaults.PROMOTED_FIELD
    column = defaults.PROMOTED_COLUMN
    target = new_warehouse(spark).bronze
    maintenance.promote_field(
        open_tables(spark, data_dir).bronze, field, column, target
    )
    was_sent = extra_field(field, "variant").isNotNull().alias("was_sent")
    return target.read().select(*LINEAGE_KEY, column, was_sent)


def restate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, restate it with the new relationship code mappings, and return the changed rows."""
    tables = open_tables(spark, data_dir)
    config = tables.config.with_common_codes(defaults.LEARNED_CODES)
    return maintenance.restate_silver(_stored_silver(tables), config)


def repair_repeated_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze without duplicates from retried loads, and count those removed per run and vendor."""
    return maintenance.deduplicate_bronze(
        open_tables(spark, data_dir).bronze, new_warehouse(spark).bronze
    )


def retract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tables, roll back unlisted and failed-but-loaded files, and return the changed members."""
    tables = open_tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.bronze.replace_partitions(tables.bronze, from_files=True)
    warehouse.payloads.replace_partitions(tables.payloads, from_files=True)
    load.store_silver(tables.bronze, tables.config, warehouse)
    publish.publish_unified(tables.bronze, tables.config, warehouse)
    invalid_files = reconcile_manifest(spark, data_dir).filter(
        F.col("verdict").isin("unlisted", "failed_but_loaded")
    )
    return maintenance.retract_files(warehouse, invalid_files, tables.config)


def _stored_bronze(tables: InputTables) -> RunTable:
    table = new_warehouse(tables.spark).bronze
    table.replace_partitions(tables.bronze, from_files=True)
    return table


def _stored_silver(tables: InputTables) -> RunTable:
    warehouse = new_warehouse(tables.spark)
    load.store_silver(tables.bronze, tables.config, warehouse)
    return warehouse.silver


def _silver_layer(tables: InputTables) -> DataFrame:
    """Read the warehouse's silver table. A plain input directory has none, so build it first in that case."""
    return (
        tables.warehouse.silver
        if isinstance(tables, WarehouseTables)
        else _stored_silver(tables)
    ).read()
