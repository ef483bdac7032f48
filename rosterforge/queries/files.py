"""Queries on the landed files: scans, row counts, fingerprints and the manifest."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.config import DELIMITED_FORMATS, FeedSpec
from rosterforge.operators import drift, manifest, suggestions
from rosterforge.queries import defaults
from rosterforge.queries.defaults import DECLARED_FIELDS, DELIVERY_RUN, new_warehouse
from rosterforge.schemas import FILE, ROW, RUN, VENDOR
from rosterforge.sinks.manifests import ManifestStore
from rosterforge.sources import records
from rosterforge.sources.blocks import add_fingerprint, read_blocks
from rosterforge.sources.scans import scan_feed
from rosterforge.sources.tables import InputTables, open_tables


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV feed's declared columns, matching them by header name in each file."""
    feed = _minimal_feed_spec(defaults.CSV_VENDOR, "csv")
    files = open_tables(spark, data_dir).read("landed_files")
    return scan_feed(files, feed, DECLARED_FIELDS[feed.source_vendor])


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text feed's declared columns using its configured delimiter."""
    tables = open_tables(spark, data_dir)
    feed = _configured_feed(tables, defaults.DELIMITED_VENDOR, "txt")
    return scan_feed(
        tables.read("landed_files"), feed, DECLARED_FIELDS[feed.source_vendor]
    )


def scan_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Excel feed's declared columns as strings, with lowercase column names."""
    tables = open_tables(spark, data_dir)
    feed = _configured_feed(tables, defaults.WORKBOOK_VENDOR, "xlsx")
    columns = {field.lower(): field for field in DECLARED_FIELDS[feed.source_vendor]}
    return scan_feed(tables.read("landed_files"), feed, columns)


def scan_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON Lines feed into its declared columns. Malformed lines still produce a row."""
    feed = _minimal_feed_spec(defaults.JSON_VENDOR, "jsonl")
    columns = {
        field.replace(".", "_"): field for field in DECLARED_FIELDS[feed.source_vendor]
    }
    return scan_feed(open_tables(spark, data_dir).read("landed_files"), feed, columns)


def number_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed record's raw text and row number, for looking up what a vendor sent."""
    tables = open_tables(spark, data_dir)
    numbered = records.number_source_rows(
        read_blocks(tables.read("landed_files"), tables.config)
    )
    return numbered.select(VENDOR, FILE, ROW, "text")


def count_delimited_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per delimited file, excluding headers and empty lines. Quoted multiline rows count once."""
    return _count_rows(open_tables(spark, data_dir), *DELIMITED_FORMATS)


def count_jsonl_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-blank lines per JSON Lines file, including malformed lines."""
    return _count_rows(open_tables(spark, data_dir), "jsonl")


def count_xlsx_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-blank rows per workbook, excluding the header."""
    return _count_rows(open_tables(spark, data_dir), "xlsx")


def fingerprint_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's size, timestamp and SHA-256, flagging content already sent or loaded."""
    tables = open_tables(spark, data_dir)
    fingerprints = add_fingerprint(tables.read("landed_files"))
    return manifest.find_resent_files(fingerprints, tables.read("manifest_entries"))


def extract_source_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed file's extract date from its path and compute the extract's age on arrival."""
    return manifest.extract_source_date(
        open_tables(spark, data_dir).read("landed_files")
    )


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-time, late, missing and unexpected files per vendor."""
    delivery = open_tables(spark, data_dir).delivery
    return manifest.delivery_timeliness(delivery.expected, delivery.landed)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added and missing fields in each landed file relative to its vendor's configuration."""
    tables = open_tables(spark, data_dir)
    return drift.schema_drift(
        records.read_records(tables.read("landed_files"), tables.config), tables.config
    )


def suggest_renamed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fallback mappings for new fields that replace a mapped field in the landed files."""
    return suggestions.suggest_renamed_fields(schema_drift_report(spark, data_dir))


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivery manifest and return each expected file's status and failure reason, if any."""
    return _store_manifest(open_tables(spark, data_dir)).read(DELIVERY_RUN.id)


def write_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivery manifest and return the latest copy, with run metadata on each entry."""
    documents = _store_manifest(open_tables(spark, data_dir)).documents()
    return documents.select(RUN, "ingested_at_utc", "input_dir", F.inline("files"))


def _minimal_feed_spec(vendor: str, file_format: str) -> FeedSpec:
    return FeedSpec(vendor, plan_type="", provider="", file_format=file_format)


def _configured_feed(tables: InputTables, vendor: str, file_format: str) -> FeedSpec:
    return replace(
        tables.config.feed(vendor) or _minimal_feed_spec(vendor, file_format),
        file_format=file_format,
    )


def _count_rows(tables: InputTables, *file_formats: str) -> DataFrame:
    config = tables.config.only(*file_formats)
    files = tables.read("landed_files").filter(F.col(VENDOR).isin(config.vendors()))
    counts = manifest.count_file_rows(read_blocks(files, config))
    return counts.select(
        VENDOR, FILE, "row_count_read", F.isnull("error").alias("is_readable")
    )


def _store_manifest(tables: InputTables) -> ManifestStore:
    delivery, config = tables.delivery, tables.config
    store = new_warehouse(tables.spark).manifests
    row_counts = manifest.count_file_rows(delivery.blocks(config))
    entries = manifest.build_manifest(
        delivery.expected, row_counts, config, DELIVERY_RUN
    )
    store.write(entries, DELIVERY_RUN, delivery.input_dir)
    return store
