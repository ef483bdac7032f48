"""Handle unparseable birth dates: detect file-level format drift and propose record-level repairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterforge.config import FeedConfig
from rosterforge.functions.dates import parse_date
from rosterforge.functions.expressions import vendor_value
from rosterforge.functions.text import is_blank
from rosterforge.operators.copies import count_records, distinct_records
from rosterforge.operators.silver import normalize_dates
from rosterforge.scale.joins import skewed_join
from rosterforge.schemas import FILE_KEY, LINEAGE_KEY, VENDOR


def date_format_shift(bronze: DataFrame, config: FeedConfig) -> DataFrame:
    """Return the files in which another vendor's date format parses more records than the configured one."""
    dob_by_format = _parse_dob_by_format(config)
    parse_flags = F.array(
        *(dob.isNotNull().cast("long") for dob in dob_by_format.values())
    )
    pattern_counts = count_records(
        bronze.withColumn("parses", parse_flags), *FILE_KEY, "parses"
    )
    format_counts = (
        F.struct(F.lit(date_format), F.sum(F.col("parses")[i] * F.col("records")))
        for i, date_format in enumerate(dob_by_format)
    )
    file_stats = pattern_counts.groupBy(*FILE_KEY).agg(
        F.sum("records").alias("records"),
        F.array(*format_counts)
        .cast("array<struct<format:string,parsed:bigint>>")
        .alias("tallies"),
    )
    configured_format = vendor_value(config.dob_formats)
    best_parsed = F.array_max("tallies.parsed")
    best_entry = F.get(
        F.filter("tallies", lambda entry: entry.parsed == best_parsed), 0
    )
    comparison = file_stats.select(
        *FILE_KEY,
        "records",
        configured_format.alias("configured_format"),
        F.coalesce(F.map_from_entries("tallies")[configured_format], F.lit(0)).alias(
            "configured_parsed"
        ),
        best_entry["format"].alias("best_format"),
        best_parsed.alias("best_parsed"),
    )
    return comparison.filter(F.col("best_parsed") > F.col("configured_parsed"))


def dob_repair_candidates(bronze: DataFrame, config: FeedConfig) -> DataFrame:
    """Propose a birth date for each record that lacks one, if there is an unambiguous candidate.

    First try parsing the raw value with every configured format, then fall back to the dates on the vendor's
    other records with the same person ID.
    """
    person_key = (VENDOR, "person_id_raw")
    normalized = normalize_dates(bronze, config)
    unambiguous_dobs = (
        normalized.filter(~is_blank("person_id_raw"))
        .groupBy(*person_key)
        .agg(F.min("dob_norm").alias("from_person"), F.max("dob_norm").alias("latest"))
        .filter(F.col("from_person") == F.col("latest"))
    )
    missing_dob = distinct_records(
        normalized.filter(F.isnull("dob_norm")), "dob_raw", "person_id_raw"
    )
    parsed_dates = F.array(*_parse_dob_by_format(config).values()).cast("array<date>")
    from_text = F.when(
        F.array_min(parsed_dates) == F.array_max(parsed_dates),
        F.array_min(parsed_dates),
    )
    basis = (
        F.when(F.isnotnull("from_text"), "other_format")
        .when(F.isnotnull("from_person"), "same_person_id")
        .otherwise("none")
    )
    return skewed_join(
        missing_dob.withColumn("from_text", from_text), unambiguous_dobs, person_key
    ).select(
        *LINEAGE_KEY,
        "dob_raw",
        F.coalesce("from_text", "from_person").alias("proposed_dob"),
        basis.alias("basis"),
    )


def _parse_dob_by_format(config: FeedConfig) -> dict[str, Column]:
    return {
        fmt: parse_date("dob_raw", fmt)
        for fmt in sorted(set(config.dob_formats.values()))
    }
