"""Maintain the silver and unified tables from an append-only stream of raw rows.

Both tables are partitioned by run, and each batch reads only the partitions of its own runs. For a warehouse,
where runs can be replaced, see `follow`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterforge import schemas
from rosterforge.config import DEFAULT_POLICY, EligibilityPolicy, FeedConfig
from rosterforge.operators.eligibility import accepted_records
from rosterforge.operators.identity import resolve_and_filter_members, run_name_hash
from rosterforge.operators.silver import SILVER_INPUTS, build_silver
from rosterforge.operators.unified import unify_members
from rosterforge.plans.load import append_new_records
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.joins import skewed_join
from rosterforge.schemas import CONTENT_COLUMNS, FILE_KEY, LINEAGE_KEY, MEMBER, RUN
from rosterforge.sinks.run_table import RunTable, collect_run_ids
from rosterforge.sinks.upsert_table import UpsertTablePerRun, keep_latest_by
from rosterforge.streaming.job import StreamJob, batch_name

# Columns that `maintain_unified` stores to re-evaluate a row when another with the same name arrives.
_SEEN_RECORDS_SCHEMA = schemas.extend_schema(
    StructType([schemas.BRONZE[name] for name in (*LINEAGE_KEY, *CONTENT_COLUMNS)]),
    name_key=schemas.LONG,
)


def maintain_silver(raw_rows: DataFrame, config: FeedConfig, folder: str) -> StreamJob:
    """Append each record to silver exactly once, no matter how often or how late its duplicates arrive.

    Each batch is deduplicated against only the stored rows from the same source files, so there is no
    streaming state to grow. Duplicates within a batch are collapsed before any shuffle.
    """
    silver = RunTable(raw_rows.sparkSession, f"{folder}/table", schemas.SILVER)

    def append_batch(batch_df: DataFrame, _: int) -> None:
        file_keys_df = materialize(batch_df.select(*FILE_KEY).distinct())
        append_new_records(silver, build_silver(batch_df, config), file_keys_df)

    return StreamJob(
        raw_rows.select(*SILVER_INPUTS).writeStream.foreachBatch(append_batch),
        folder,
        silver.read,
    )


def maintain_unified(
    raw_rows: DataFrame,
    config: FeedConfig,
    folder: str,
    policy: EligibilityPolicy = DEFAULT_POLICY,
) -> StreamJob:
    """Keep the unified table consistent with all rows seen so far, revising earlier eligibility decisions.

    Records affect each other only if they are duplicates or belong to the same member. In both cases they share
    a name and a run, so each batch re-evaluates only the stored rows that match its name keys.
    """
    spark = raw_rows.sparkSession
    seen = RunTable(spark, f"{folder}/seen", _SEEN_RECORDS_SCHEMA)
    unified = UpsertTablePerRun(
        spark, f"{folder}/table", schemas.UNIFIED, keep_latest_by(MEMBER)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.withColumn("name_key", run_name_hash())
        # Replaying a batch only appends duplicates, which do not affect eligibility decisions.
        seen.append(incoming_df)
        keys_df = materialize(incoming_df.select(RUN, "name_key").distinct())
        affected_df = materialize(
            skewed_join(
                seen.read_runs(collect_run_ids(keys_df)),
                keys_df,
                ["name_key"],
                "left_semi",
            )
        )
        members_df = unify_members(accepted_records(affected_df, config, policy))
        # Ineligible members get a key-only tombstone row that supersedes any earlier row.
        member_keys_df = (
            resolve_and_filter_members(affected_df, config)
            .select(MEMBER, RUN)
            .distinct()
        )
        unified.upsert(
            batch_name(batch_id), members_df.join(member_keys_df, [MEMBER, RUN], "full")
        )

    def read_eligible_members() -> DataFrame:
        return unified.read().filter(F.isnotnull("source_lineage"))

    records_df = raw_rows.select(*LINEAGE_KEY, *CONTENT_COLUMNS)
    return StreamJob(
        records_df.writeStream.foreachBatch(upsert_batch), folder, read_eligible_members
    )
