"""Data quality queries for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterforge.config import FeedConfig
from rosterforge.models import column_mapping, file_anomalies
from rosterforge.operators import (
    birth_dates,
    drift,
    profiles,
    quality,
    sketches,
    suggestions,
)
from rosterforge.operators.silver import normalize
from rosterforge.queries import defaults
from rosterforge.queries.layers import verify_extraction
from rosterforge.sources.records import read_records
from rosterforge.sources.tables import open_tables


def data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing raw fields, the scorecard, failed extraction checks and a sample record per vendor."""
    tables = open_tables(spark, data_dir)
    return quality.data_audit(
        tables.bronze, tables.config, verify_extraction(spark, data_dir)
    )


def missing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bronze rows with a missing first name, birth date or address, per vendor."""
    return quality.missing_field_profile(open_tables(spark, data_dir).bronze)


def normalization_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report normalization success rates for birth dates, relationships and names per vendor."""
    return quality.normalization_scorecard(_normalized_bronze(spark, data_dir))


def trace_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized values of each vendor's first record."""
    tables = open_tables(spark, data_dir)
    return quality.trace_per_vendor(tables.bronze, tables.config)


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vendor's normalization success rates across runs and flag sudden drops."""
    return quality.quality_trend(_normalized_bronze(spark, data_dir))


def sample_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized values of the CSV feed's first three records per run."""
    return quality.sample_normalized(
        _normalized_bronze(spark, data_dir), defaults.CSV_VENDOR
    )


def relationship_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vendor's raw relationship codes with their normalized values."""
    tables = open_tables(spark, data_dir)
    return quality.relationship_matrix(tables.bronze, tables.config)


def suggest_relationship_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a mapping for each unknown relationship code based on the same members' other records."""
    tables = open_tables(spark, data_dir)
    return suggestions.suggest_relationship_codes(tables.bronze, tables.config)


def status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vendor's status values as active, inactive or unknown."""
    return quality.status_matrix(open_tables(spark, data_dir).bronze)


def dob_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vendor's raw birth dates with their parsed values."""
    tables = open_tables(spark, data_dir)
    return quality.dob_matrix(tables.bronze, tables.config)


def dob_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vendor's three most frequent parsed birth dates, plus all unparsed values and their count."""
    return quality.dob_review(dob_matrix(spark, data_dir))


def dob_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vendor's three most frequent parsed birth dates, plus all unparsed values."""
    return quality.dob_review_sample(dob_matrix(spark, data_dir))


def unparsed_date_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vendors with unparseable birth dates and the number of such values."""
    return quality.unparsed_date_alerts(dob_matrix(spark, data_dir))


def date_format_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded files whose birth dates match another known format better than the configured one."""
    tables = open_tables(spark, data_dir)
    return birth_dates.date_format_shift(tables.bronze, tables.config)


def dob_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a corrected date, with its rationale, for each record with an unparseable birth date."""
    tables = open_tables(spark, data_dir)
    return birth_dates.dob_repair_candidates(tables.bronze, tables.config)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each vendor's data columns: null, blank and distinct counts, longest value and mode."""
    return profiles.column_profile(open_tables(spark, data_dir).bronze)


def payload_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vendor's payload fields and JSON types with the runs in which they appeared."""
    tables = open_tables(spark, data_dir)
    return drift.payload_schema_history(tables.payloads, tables.read("column_mappings"))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age percentiles per vendor and relationship to reveal birth dates in the wrong century."""
    tables = open_tables(spark, data_dir)
    return sketches.age_quantiles(tables.bronze, tables.config)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholders and other frequent values in each vendor's IDs, birth dates and ZIP codes."""
    return sketches.frequent_values(open_tables(spark, data_dir).bronze)


def detect_anomalous_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all loaded files by deviation from their vendor's baseline and report where they deviate."""
    tables = open_tables(spark, data_dir)
    features = file_anomalies.profile_files(
        tables.bronze, tables.read("manifest_entries"), tables.config
    )
    return file_anomalies.detect_anomalous_files(features)


def suggest_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a bronze column for each of the new vendor's fields, based only on its values."""
    tables = open_tables(spark, data_dir)
    records = read_records(
        tables.read("landed_files"), FeedConfig((defaults.UNMAPPED_NEW_FEED,))
    )
    return column_mapping.suggest_column_mapping(tables.bronze, records)


def _normalized_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return normalize(tables.bronze, tables.config)
