"""Build and reconcile the file manifest: expected files, landed files, row counts and load status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.config import FILE_FORMATS, FeedConfig, Run
from rosterforge.functions.dates import (
    date_in_path,
    floor_time,
    to_utc_timestamp_ntz,
    format_utc_timestamp,
)
from rosterforge.operators.copies import count_records
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.joins import skewed_join, union_by_name
from rosterforge.schemas import FILE, FILE_KEY, FINGERPRINT, RUN, VENDOR

SUCCESS = "success"
FAILED = "failed"


def count_file_rows(blocks: DataFrame) -> DataFrame:
    """Return each file's fingerprint, `error` and record count (`row_count_read`) without parsing records."""
    record_count = F.sum(F.coalesce(F.array_size("records"), F.lit(0)))
    return blocks.groupBy(*FINGERPRINT.names, "error").agg(
        record_count.alias("row_count_read")
    )


def build_manifest(
    expected: DataFrame,
    file_counts: DataFrame,
    config: FeedConfig,
    run: Run,
    input_dir: str = "input",
    require_non_empty: bool = True,
) -> DataFrame:
    """Build one entry per expected file from `count_file_rows` output. Failed files keep their fingerprint."""
    path = F.concat(F.lit(f"{input_dir}/"), FILE)
    row_count = F.coalesce("row_count_read", F.lit(0))
    failure_checks = {
        "missing": (F.isnull("sha256"), "Missing expected input file"),
        "unsupported": (
            ~F.col(VENDOR).isin(config.vendors(*FILE_FORMATS)),
            "No known format is configured",
        ),
        "unreadable": (F.isnotnull("error"), "Unreadable file"),
        "empty": ((row_count == 0) & F.lit(require_non_empty), "File without records"),
    }
    failure = F.coalesce(
        *(F.when(condition, name) for name, (condition, _) in failure_checks.items())
    )
    message = F.coalesce(
        *(F.when(condition, text) for condition, text in failure_checks.values())
    )
    return expected.join(file_counts, [FILE, VENDOR], "left").select(
        F.lit(run.id).alias(RUN),
        VENDOR,
        FILE,
        path.alias("relative_path"),
        F.coalesce("size_bytes", F.lit(0)).alias("size_bytes"),
        F.coalesce(format_utc_timestamp("modified_at"), F.lit("")).alias(
            "modified_time_utc"
        ),
        F.coalesce("sha256", F.lit("")).alias("sha256"),
        row_count.alias("row_count_read"),
        F.when(failure.isNull(), SUCCESS).otherwise(FAILED).alias("status"),
        failure.alias("failure"),
        F.when(failure.isNotNull(), F.concat_ws(": ", message, path, "error")).alias(
            "error"
        ),
    )


def find_resent_files(
    fingerprints: DataFrame, manifest_entries: DataFrame
) -> DataFrame:
    """Match each file by checksum to the original it duplicates and the latest run that loaded that content."""
    fingerprints = materialize(fingerprints.select(*FINGERPRINT.names))
    landed = fingerprints.select(
        "sha256", F.struct("modified_at", FILE).alias("arrival")
    )
    loaded = manifest_entries.filter(F.col("status") == SUCCESS).select("sha256", RUN)
    checksum_history = (
        union_by_name([landed, loaded])
        .groupBy("sha256")
        .agg(
            F.min("arrival")[FILE].alias("original"), F.max(RUN).alias("loaded_in_run")
        )
    )
    return skewed_join(fingerprints, checksum_history, ["sha256"]).select(
        FILE,
        VENDOR,
        "size_bytes",
        floor_time("modified_at").alias("modified_time"),
        "sha256",
        F.nullif("original", FILE).alias("copy_of"),
        "loaded_in_run",
    )


def extract_source_date(files: DataFrame) -> DataFrame:
    """Parse each file's extract date from its path and compute the lag in days until its arrival."""
    with_dates = files.withColumn("source_extract_date", date_in_path(FILE))
    lag_days = F.datediff(
        to_utc_timestamp_ntz("modified_at").cast("date"), "source_extract_date"
    )
    return with_dates.select(
        FILE, VENDOR, "source_extract_date", lag_days.alias("lag_days")
    )


def delivery_timeliness(expected: DataFrame, landed: DataFrame) -> DataFrame:
    """Count on-time, late, missing and unexpected files per vendor."""
    files = expected.select(FILE, VENDOR, "due_at", F.lit(True).alias("listed")).join(
        landed.select(FILE, VENDOR, "modified_at"), [FILE, VENDOR], "full"
    )
    is_expected = F.isnotnull("listed")
    has_landed = F.isnotnull("modified_at")
    is_late = F.coalesce(F.col("modified_at") > F.col("due_at"), F.lit(False))
    delay_seconds = F.call_function(
        "div", F.unix_micros("modified_at") - F.unix_micros("due_at"), F.lit(1_000_000)
    )
    return files.groupBy(VENDOR).agg(
        F.count_if(is_expected & has_landed & ~is_late).alias("on_time_files"),
        F.count_if(is_late).alias("late_files"),
        F.count_if(~has_landed).alias("missing_files"),
        F.count_if(~is_expected).alias("unexpected_files"),
        F.max(F.when(is_late, delay_seconds)).alias("max_late_seconds"),
    )


def reconcile_manifest(manifest_entries: DataFrame, bronze: DataFrame) -> DataFrame:
    """Reconcile the manifest with bronze record counts, returning a `verdict` for every file in either."""
    files = manifest_entries.join(
        count_records(bronze, *FILE_KEY), list(FILE_KEY), "full"
    )
    stored_rows = F.col("stored_rows")
    record_count = F.col("records")
    manifest_rows = F.col("row_count_read")
    has_failed = F.col("status") != SUCCESS
    verdict = (
        F.when(F.isnull("status"), "unlisted")
        .when(has_failed & (stored_rows > 0), "failed_but_loaded")
        .when(has_failed, "failed")
        .when(record_count < manifest_rows, "short")
        .when(record_count > manifest_rows, "over")
        .when(stored_rows > record_count, "repeated")
        .otherwise("ok")
    )
    file_counts = files.fillna(0, ["stored_rows", "records"])
    return file_counts.select(
        *FILE_KEY, manifest_rows, stored_rows, record_count, verdict.alias("verdict")
    )
