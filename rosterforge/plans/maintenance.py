"""Maintenance jobs that update a warehouse as feeds change, without re-ingesting vendor files.

Jobs that take `bronze` and a `target` can run in place: `target` may be the table `bronze` was read from.
"""

import re
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.config import DEFAULT_POLICY, EligibilityPolicy, FeedConfig, FeedSpec
from rosterforge.errors import ConfigError, IntegrityError
from rosterforge.operators.bronze import (
    conform_schema,
    fill_promoted_columns,
    stage_records,
    with_promoted_column,
)
from rosterforge.operators.copies import (
    count_records,
    sha256_digest,
    deduplicate_by_lineage,
)
from rosterforge.operators.eligibility import accepted_records, judge_records
from rosterforge.operators.outcomes import compare_outcomes
from rosterforge.operators.replay import replay_changes, replay_payloads
from rosterforge.operators.silver import normalize_relationships
from rosterforge.plans.load import Load
from rosterforge.plans.publish import build_validated_members
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.joins import lookup_join, union_by_name
from rosterforge.schemas import BRONZE, FILE_KEY, LINEAGE_KEY, MEMBER, RUN, VENDOR
from rosterforge.sinks.formats import unsorted_writes
from rosterforge.sinks.run_table import SMALL_FILE_ROWS, RunTable, collect_run_ids
from rosterforge.sinks.warehouse import Warehouse

# Hashes are only eight bytes each, so the broadcast row limit can be higher than for other tables.
_MAX_BROADCAST_HASHES = 1_000_000


def onboard_vendor(
    load: Load,
    feed: FeedSpec,
    codes: Mapping[str, str],
    policy: EligibilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run a load with an additional feed, and compare each vendor's outcome counts before and after."""
    config = load.config
    new_config = load.config.with_feed(feed, codes)
    replace(load, config=new_config).execute()
    after = load.warehouse.bronze.read(load.run.id).select(*BRONZE.names)
    before = after.filter(F.col(VENDOR) != feed.source_vendor)
    if old_feed := config.feed(feed.source_vendor):
        old_records = stage_records(
            load.delivery.records(FeedConfig((old_feed,))), config, load.run
        )
        before = before.unionByName(materialize(conform_schema(old_records, BRONZE)))
    return compare_outcomes(
        judge_records(before, config, policy), judge_records(after, new_config, policy)
    )


def replay_bronze(
    bronze: DataFrame, payloads: DataFrame, config: FeedConfig, target: RunTable
) -> DataFrame:
    """Rebuild bronze from the payloads using the mappings in `config`. Returns the changed values."""
    replayed = materialize(replay_payloads(bronze, payloads, config))
    target.replace_partitions(fill_promoted_columns(replayed, target.schema))
    return replay_changes(replayed)


def promote_field(bronze: DataFrame, field: str, column: str, target: RunTable) -> None:
    """Promote an `extra_payload` field to a bronze column and backfill it. Later loads also populate it."""
    if column.lower() in BRONZE.names:
        raise ConfigError(
            f"{column} is a column of every raw table and cannot be promoted into"
        )
    if not re.fullmatch("[a-z][a-z0-9_]*", column):
        raise ConfigError(
            f"{column!r} is no column name: use lower-case letters, digits and underscores"
        )
    new_schema = with_promoted_column(target.schema, field, column)
    target.declare(new_schema)
    target.replace_partitions(
        fill_promoted_columns(deduplicate_by_lineage(bronze), new_schema)
    )


def restate_silver(silver: RunTable, config: FeedConfig) -> DataFrame:
    """Apply the current relationship codes to the silver table. Returns the changed rows.

    Only partitions with a changed row are rewritten, and only changed rows get a new `cleaned_at`.
    """
    existing = silver.read().withColumn("old_relationship", F.col("relationship_norm"))
    df = normalize_relationships(existing, config)
    is_changed = ~F.equal_null("old_relationship", "relationship_norm")
    new_relationship = F.col("relationship_norm").alias("new_relationship")
    changes = materialize(
        df.filter(is_changed).select(
            *LINEAGE_KEY, "relationship_raw", "old_relationship", new_relationship
        )
    )
    rows_to_rewrite = lookup_join(
        df, changes.select(RUN, VENDOR).distinct(), [RUN, VENDOR], "left_semi"
    )
    cleaned_at = F.when(is_changed, F.current_timestamp()).otherwise(
        F.col("cleaned_at")
    )
    silver.replace_partitions(rows_to_rewrite.withColumn("cleaned_at", cleaned_at))
    return changes


def deduplicate_bronze(bronze: DataFrame, target: RunTable) -> DataFrame:
    """Deduplicate bronze by lineage key into `target`, verify the output, and report the rows removed."""
    keys = [RUN, VENDOR]
    counts_by_file = count_records(bronze, *FILE_KEY)
    before = counts_by_file.groupBy(*keys).agg(
        F.sum("stored_rows").alias("rows_before"),
        F.sum("records").alias("records_before"),
        F.count_if(F.col("stored_rows") > F.col("records")).alias("files_affected"),
    )
    # Materialize the counts now, because the write may replace the files that `bronze` reads.
    before = materialize(before)
    target.replace_partitions(deduplicate_by_lineage(bronze))

    after = count_records(target.read(), *keys).withColumnRenamed(
        "stored_rows", "rows_after"
    )
    report = materialize(before.join(after, keys, "left"))
    is_valid = F.equal_null("rows_after", "records") & F.equal_null(
        "records", "records_before"
    )
    if not report.filter(~is_valid).isEmpty():
        raise IntegrityError(
            f"{target.path} does not hold each lineage key exactly once"
        )
    rows_removed = (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")
    return report.select(
        *keys, "rows_before", "rows_after", rows_removed, "files_affected"
    )


def compact_files(
    table: RunTable, run_id: str | None = None, min_rows: int = SMALL_FILE_ROWS
) -> DataFrame:
    """Compact small files from streaming appends, and return file counts for each rewritten partition.

    A run/vendor partition is compacted if it has multiple files averaging fewer than `min_rows` rows. All
    rows are preserved, including duplicates. Nothing may append to these runs during compaction.
    """
    keys = [RUN, VENDOR]

    def get_file_stats(alias: str) -> DataFrame:
        by_file = (
            table.read(run_id)
            .withColumn("file", F.input_file_name())
            .groupBy(*keys, "file")
            .count()
        )
        return by_file.groupBy(*keys).agg(
            F.sum("count").alias("stored_rows"), F.count("*").alias(alias)
        )

    is_fragmented = (F.col("files_before") > 1) & (
        F.col("stored_rows") < min_rows * F.col("files_before")
    )
    fragmented = materialize(get_file_stats("files_before").filter(is_fragmented))
    if run_ids := collect_run_ids(fragmented):
        rows_to_rewrite = lookup_join(
            table.read_runs(run_ids), fragmented.select(keys), keys, "left_semi"
        )
        table.replace_partitions(rows_to_rewrite)
    return materialize(
        fragmented.join(get_file_stats("files_after").drop("stored_rows"), keys)
    )


def retract_files(
    warehouse: Warehouse,
    files: DataFrame,
    config: FeedConfig,
    policy: EligibilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Delete the records of `files` (keyed by run, vendor and name) from all layers and restate members.

    Only affected runs are rewritten, each in full, so a rerun completes an interrupted attempt and is
    otherwise a no-op. Returns the changes to published members: `ended`, `added` or `changed`.
    """
    files = materialize(files.select(*FILE_KEY).distinct())
    run_ids = collect_run_ids(files)

    def read_remaining(layer: RunTable, run_ids: list[str]) -> DataFrame:
        return lookup_join(layer.read_runs(run_ids), files, FILE_KEY, "left_anti")

    published_runs = sorted({*run_ids} & {*warehouse.unified.run_ids()})
    members = build_validated_members(
        accepted_records(
            read_remaining(warehouse.bronze, published_runs), config, policy
        )
    )
    changes = materialize(
        _changed_members(warehouse.unified.read_runs(published_runs), members)
    )
    restated_runs = collect_run_ids(changes)
    # Rewrite members first, so that their lineage never references a deleted record.
    warehouse.unified.replace_listed_runs(
        members.filter(F.col(RUN).isin(restated_runs)), restated_runs
    )
    for layer in (warehouse.silver, warehouse.payloads, warehouse.bronze):
        if affected_runs := collect_run_ids(
            lookup_join(layer.read_runs(run_ids), files, FILE_KEY, "left_semi")
        ):
            with unsorted_writes(warehouse.spark):
                layer.replace_listed_runs(
                    read_remaining(layer, affected_runs), affected_runs
                )
    return changes


def _changed_members(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two member snapshots. Most members are unchanged, so join full rows only where digests differ."""
    snapshots = {"old": before, "new": after}
    key = F.xxhash64(RUN, MEMBER).alias("key")
    digest = sha256_digest(*after.columns).alias("digest")
    digests = union_by_name(
        df.select(key, digest, F.lit(1).alias(name)) for name, df in snapshots.items()
    )
    comparison = digests.groupBy("key", "digest").agg(
        (F.count("old") == F.count("new")).alias("is_same")
    )
    candidate_keys = materialize(
        comparison.filter("NOT is_same").select("key").distinct()
    )

    def select_candidates(name: str) -> DataFrame:
        df = snapshots[name].select(key, RUN, MEMBER, F.struct("*").alias(name))
        return lookup_join(
            df, candidate_keys, ["key"], "left_semi", _MAX_BROADCAST_HASHES
        ).drop("key")

    old, new = map(select_candidates, snapshots)
    diff = old.join(new, [RUN, MEMBER], "full").filter(~F.equal_null("old", "new"))
    change_type = (
        F.when(F.isnull("new"), "ended")
        .when(F.isnull("old"), "added")
        .otherwise("changed")
    )
    lineage_columns = (
        F.col(name)["source_lineage"].alias(f"{name}_lineage") for name in snapshots
    )
    return diff.select(RUN, MEMBER, change_type.alias("change_type"), *lineage_columns)
