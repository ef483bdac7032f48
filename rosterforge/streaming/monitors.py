"""Registries and monitors built on the stream of raw rows. Each batch writes only the rows it changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.config import DEFAULT_POLICY, EligibilityPolicy, FeedConfig
from rosterforge.functions.dates import floor_time
from rosterforge.operators.identity import resolve_and_filter_members
from rosterforge.operators.quality import normalization_checks, with_dob_parse_rate
from rosterforge.operators.rules import is_active
from rosterforge.operators.silver import normalize
from rosterforge.scale.groups import first_per_group
from rosterforge.scale.joins import union_by_name
from rosterforge.schemas import (
    FILE,
    LINEAGE_KEY,
    MEMBER,
    PLAN_COLUMNS,
    POSITION_COLUMNS,
    ROW,
    RUN,
    VENDOR,
)
from rosterforge.sinks.upsert_table import UpsertTablePerRun, keep_latest_by
from rosterforge.streaming.job import StreamJob, batch_name, upsert_stream

HOUR_SECONDS = 3600


def register_source_rows(raw_rows: DataFrame, folder: str) -> StreamJob:
    """Track each vendor's distinct source rows by hash, recording where they were first and last seen."""
    key_columns = ("record_hash_raw", VENDOR)
    aggregated_df = raw_rows.groupBy(*key_columns).agg(
        F.min(F.struct(RUN, FILE, ROW)).alias("first"), F.collect_set(RUN).alias("runs")
    )
    registry_df = aggregated_df.select(
        VENDOR,
        "record_hash_raw",
        F.col("first")[RUN].alias("first_run_id"),
        F.col("first")[FILE].alias("first_file"),
        F.col("first")[ROW].alias("first_row"),
        F.array_max("runs").alias("last_run_id"),
        F.size("runs").cast("long").alias("run_count"),
    )
    return upsert_stream(registry_df, folder, keep_latest_by(*key_columns))


def hourly_scorecard(raw_rows: DataFrame, config: FeedConfig, folder: str) -> StreamJob:
    """Compute the normalization scorecard per vendor and UTC ingestion hour. Stored duplicates count toward volume."""
    window_start = floor_time("ingested_at", HOUR_SECONDS).alias("window_start")
    counts = (
        F.count_if(check).alias(name) for name, check in normalization_checks().items()
    )
    scorecard_df = (
        normalize(raw_rows, config)
        .groupBy(VENDOR, window_start)
        .agg(F.count("*").alias("total"), *counts)
    )
    return upsert_stream(
        with_dob_parse_rate(scorecard_df),
        folder,
        keep_latest_by(VENDOR, "window_start"),
    )


def reconcile_payloads(
    raw_rows: DataFrame,
    payloads_df: DataFrame,
    folder: str,
    max_gap_seconds: int = HOUR_SECONDS,
) -> StreamJob:
    """Reconcile raw rows with payloads by lineage key, classifying payloads as matched, late, missing or orphaned.

    A stream-stream join would emit an unmatched row only after the watermark passes and drop any later match.
    This job reports unmatched rows immediately and updates their status when the other side arrives.
    Both sides are merged in the table's run partition, so no streaming state is needed.
    """
    raw_times_df = raw_rows.select(*LINEAGE_KEY, F.col("ingested_at").alias("raw_at"))
    payload_times_df = payloads_df.select(
        *LINEAGE_KEY, F.col("ingested_at").alias("payload_at")
    )
    gap_micros = F.abs(F.unix_micros("raw_at") - F.unix_micros("payload_at"))
    match_status = (
        F.when(F.isnull("payload_at"), "missing_payload")
        .when(F.isnull("raw_at"), "orphan_payload")
        .when(gap_micros <= max_gap_seconds * 1_000_000, "matched")
        .otherwise("late")
    )

    def reconcile(df: DataFrame) -> DataFrame:
        latest_timestamps = (
            F.max(name).alias(name) for name in ("raw_at", "payload_at")
        )
        return (
            df.groupBy(*LINEAGE_KEY)
            .agg(*latest_timestamps)
            .withColumn("pairing", match_status)
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_name(batch_id), reconcile(batch_df))

    events_df = union_by_name([raw_times_df, payload_times_df])
    table = UpsertTablePerRun(
        events_df.sparkSession,
        f"{folder}/table",
        reconcile(events_df).schema,
        reconcile,
    )
    return StreamJob(
        events_df.writeStream.foreachBatch(upsert_batch), folder, table.read
    )


def track_current_coverage(
    raw_rows: DataFrame,
    config: FeedConfig,
    folder: str,
    policy: EligibilityPolicy = DEFAULT_POLICY,
) -> StreamJob:
    """Track the plan and status per member and plan type, using the first record with the highest run ID.

    Precedence depends on record values rather than arrival order, so the output table is the only state.
    """
    coverage_df = resolve_and_filter_members(raw_rows, config).select(
        MEMBER,
        "plan_type",
        *LINEAGE_KEY,
        *PLAN_COLUMNS,
        is_active(policy).alias("is_active"),
    )

    def get_latest_coverage(df: DataFrame) -> DataFrame:
        return first_per_group(
            df, [MEMBER, "plan_type"], [F.desc(RUN), *POSITION_COLUMNS]
        )

    return upsert_stream(
        coverage_df, folder, get_latest_coverage, merge_each_batch=True
    )
