"""Streaming queries that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from rosterforge.config import DEFAULT_POLICY
from rosterforge.queries.defaults import DELIVERY_RUN, new_warehouse
from rosterforge.scale.checkpoints import new_scratch_path
from rosterforge.sources.tables import open_tables
from rosterforge.streaming import ingest, layers, monitors


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files incrementally as they land and return the bronze table."""
    tables = open_tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    files = tables.stream("landed_files")
    return ingest.ingest_files(files, tables.config, DELIVERY_RUN, warehouse).catch_up()


def stream_files_to_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the warehouse layers as files land, and return the unified table."""
    tables = open_tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    files = tables.stream("landed_files")
    ingest.ingest_files(
        files, tables.config, DELIVERY_RUN, warehouse, DEFAULT_POLICY
    ).catch_up()
    return warehouse.unified.read(DELIVERY_RUN.id)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table incrementally, including each retried or late-arriving row exactly once."""
    tables = open_tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "silver")
    return layers.maintain_silver(
        tables.stream("raw_staging"), tables.config, output_dir
    ).catch_up()


def stream_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unified table incrementally, re-evaluating eligibility as late rows arrive."""
    tables = open_tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "unified")
    return layers.maintain_unified(
        tables.stream("raw_staging"), tables.config, output_dir
    ).catch_up()


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each vendor's source rows, tracking when each was first and last seen."""
    tables = open_tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "register")
    return monitors.register_source_rows(
        tables.stream("raw_staging"), output_dir
    ).catch_up()


def stream_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly load volume and data quality metrics per vendor."""
    tables = open_tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "scorecard")
    return monitors.hourly_scorecard(
        tables.stream("raw_staging"), tables.config, output_dir
    ).catch_up()


def stream_lineage_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each lineage key's bronze row and payload arrived within an hour of each other."""
    tables = open_tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "pairings")
    streams = (tables.stream("raw_staging"), tables.stream("raw_staging_payload"))
    return monitors.reconcile_payloads(*streams, output_dir).catch_up()


def stream_current_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each member's latest reported plan and status per plan type."""
    tables = open_tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "coverage")
    return monitors.track_current_coverage(
        tables.stream("raw_staging"), tables.config, output_dir
    ).catch_up()
