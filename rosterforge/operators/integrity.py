"""Integrity checks that reconcile records across layers and against their raw payloads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.documents import parse_object, get_json_value
from rosterforge.functions.expressions import total, vendor_case
from rosterforge.operators.copies import count_records, distinct_records
from rosterforge.operators.manifest import SUCCESS, reconcile_manifest
from rosterforge.scale.joins import union_by_name
from rosterforge.schemas import (
    FILE_KEY,
    LINEAGE_KEY,
    OTHER_RELATIONSHIP,
    RECORD_KEY,
    ROW,
    RUN,
    VENDOR,
)

FAULT_COUNTS = ("payload_faults", "silver_faults", "file_faults")
# `reconcile_manifest` verdicts indicating that a file's stored records do not match the manifest.
_FILE_FAULTS = ("unlisted", "failed_but_loaded", "short", "over")


def layer_counts(
    bronze: DataFrame,
    payloads: DataFrame,
    silver: DataFrame,
    by: Sequence[str] = (RUN,),
) -> DataFrame:
    """Count rows per layer, distinct bronze records, and bronze rows that have a payload (`joined_rows`)."""
    marker = F.lit(1)
    bronze_keys = bronze.select(*LINEAGE_KEY, marker.alias("bronze"))
    payload_keys = payloads.select(*LINEAGE_KEY, marker.alias("payload"))
    all_keys = union_by_name([bronze_keys, payload_keys])
    key_counts = all_keys.groupBy(*LINEAGE_KEY).agg(
        F.count("bronze").alias("bronze_rows"),
        F.max("bronze").alias("bronze_records"),
        F.count("payload").alias("payload_rows"),
        F.when(F.count("payload") > 0, F.count("bronze")).alias("joined_rows"),
    )
    all_counts = union_by_name(
        [key_counts, silver.select(*by, marker.alias("silver_rows"))]
    )
    count_columns = (
        "bronze_rows",
        "bronze_records",
        "payload_rows",
        "silver_rows",
        "joined_rows",
    )
    return all_counts.groupBy(*by).agg(*map(total, count_columns))


def latest_run(df: DataFrame) -> DataFrame:
    """Return a single row with the maximum run id, which is null for an empty table."""
    return df.agg(F.max(RUN).alias(RUN))


def validate_runs(
    bronze: DataFrame, payloads: DataFrame, silver: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Report layer row counts for `run_id` (default: every run) and whether they are equal and nonzero.

    `is_latest` flags the maximum run id in silver.
    """
    run_filter = F.lit(True) if run_id is None else F.col(RUN) == run_id
    counts = layer_counts(
        bronze.filter(run_filter),
        payloads.filter(run_filter),
        silver.filter(run_filter),
    )
    counts = counts.withColumnRenamed("bronze_rows", "raw_rows").drop("bronze_records")
    report = counts.withColumn("passed", _layer_counts_match(counts))
    latest = latest_run(silver).withColumn("is_latest", F.lit(True))
    return report.join(latest, RUN, "left").fillna({"is_latest": False})


def count_faults(
    manifest: DataFrame, bronze: DataFrame, payloads: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return the number of bronze `records` and the `FAULT_COUNTS` for each run.

    A lineage key is a fault if it appears in bronze or the compared layer but not both, so missing and extra
    keys do not cancel out. Duplicate rows for a key count once and are not faults.
    """
    layers = {"bronze": bronze, "payload": payloads, "silver": silver}
    keys = union_by_name(
        df.select(*LINEAGE_KEY, F.lit(1).alias(name)) for name, df in layers.items()
    )
    in_layer = {name: F.count(name) > 0 for name in layers}
    record_flags = keys.groupBy(*RECORD_KEY).agg(
        in_layer["bronze"].alias("records"),
        *(
            (in_layer["bronze"] != in_layer[name]).alias(f"{name}_faults")
            for name in ("payload", "silver")
        ),
    )
    is_file_fault = F.col("verdict").isin(*_FILE_FAULTS).alias("file_faults")
    flags = union_by_name(
        [record_flags, reconcile_manifest(manifest, bronze).select(RUN, is_file_fault)]
    )
    return flags.groupBy(RUN).agg(
        *(F.count_if(name).alias(name) for name in ("records", *FAULT_COUNTS))
    )


def summarize_load(
    manifest: DataFrame, bronze: DataFrame, payloads: DataFrame, silver: DataFrame
) -> DataFrame:
    """Summarize manifest, layer and quality counts per run and vendor, and check that row counts match."""
    keys = (RUN, VENDOR)
    file_counts = manifest.groupBy(*keys).agg(
        F.count_if(F.col("status") == SUCCESS).alias("files_loaded"),
        F.count_if(F.col("status") != SUCCESS).alias("files_failed"),
        F.sum("row_count_read").alias("manifest_rows"),
    )
    quality = silver.groupBy(*keys).agg(
        F.count("dob_norm").alias("parsed_dobs"),
        F.count_if(F.col("relationship_norm") == OTHER_RELATIONSHIP).alias(
            "unknown_rels"
        ),
    )
    metrics = union_by_name(
        [
            file_counts,
            layer_counts(bronze, payloads, silver, keys).drop("bronze_records"),
            quality,
        ]
    )
    summary = metrics.groupBy(*keys).agg(*map(total, metrics.drop(*keys).columns))
    return summary.withColumn("passed", _layer_counts_match(summary))


def ingest_counts(bronze: DataFrame) -> DataFrame:
    """Count rows, records and files per run and vendor, with subtotals for each and a grand total."""
    file_counts = count_records(bronze, *FILE_KEY).withColumn("files", F.lit(1))
    totals = [total(name) for name in ("stored_rows", "records", "files")]
    cube = file_counts.cube(RUN, VENDOR).agg(*totals)
    # A cube over empty input has no grand total row, so union a zero row to guarantee one.
    zero_row = bronze.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("files")
    )
    return union_by_name([cube, zero_row]).groupBy(RUN, VENDOR).agg(*totals)


def lineage_completeness(bronze: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count matched records, missing payloads, orphan payloads and hash mismatches per file."""
    bronze_hashes = bronze.select(
        *LINEAGE_KEY, F.col("record_hash_raw").alias("raw_hash"), F.lit(1).alias("raw")
    )
    payload_hashes = payloads.select(
        *LINEAGE_KEY,
        F.col("record_hash_raw").alias("kept_hash"),
        F.lit(1).alias("kept"),
    )
    agg_exprs = (
        F.max(name).alias(name) for name in ("raw_hash", "raw", "kept_hash", "kept")
    )
    records = (
        union_by_name([bronze_hashes, payload_hashes])
        .groupBy(*RECORD_KEY)
        .agg(*agg_exprs)
    )
    is_missing = F.isnull("kept")
    is_orphan = F.isnull("raw")
    is_mismatch = F.col("raw_hash") != F.col("kept_hash")
    return records.groupBy(*FILE_KEY).agg(
        F.count_if(~is_missing & ~is_orphan).alias("matched"),
        F.count_if(is_missing).alias("missing_payloads"),
        F.count_if(is_orphan).alias("orphan_payloads"),
        F.count_if(is_mismatch).alias("hash_mismatches"),
        F.min(F.when(is_missing | is_orphan | is_mismatch, F.col(ROW))).alias(
            "first_bad_row"
        ),
    )


def verify_extraction(
    bronze: DataFrame, payloads: DataFrame, column: str, field_paths: Mapping[str, str]
) -> DataFrame:
    """Compare a bronze column with the value in each record's payload, using null-safe equality.

    `field_paths` maps each vendor to check to a dotted path in its payloads. Records are joined to payloads
    on both lineage key and record hash.
    """
    vendor_filter = F.col(VENDOR).isin(list(field_paths))
    records = distinct_records(bronze.filter(vendor_filter), "record_hash_raw", column)
    joined = records.join(
        payloads.filter(vendor_filter), [*RECORD_KEY, "record_hash_raw"]
    )
    document = parse_object("raw_payload_json")
    payload_value = vendor_case(
        field_paths, lambda path: get_json_value(document, path.split(".")), "string"
    )
    return joined.withColumn("payload_value", payload_value).select(
        *LINEAGE_KEY,
        "payload_value",
        column,
        F.equal_null("payload_value", column).alias("is_match"),
    )


def _layer_counts_match(counts: DataFrame) -> Column:
    count_columns = [name for name in counts.columns if name.endswith("_rows")]
    return (F.least(*count_columns) == F.greatest(*count_columns)) & (
        F.least(*count_columns) > 0
    )
