"""Load a delivery into a warehouse: write the manifest, bronze, payloads and silver, then reconcile them."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.config import FeedConfig, Run
from rosterforge.errors import ConfigError, IntegrityError
from rosterforge.operators.bronze import fill_promoted_columns, stage_records
from rosterforge.operators.copies import deduplicate_for_write
from rosterforge.operators.integrity import summarize_load
from rosterforge.operators.manifest import build_manifest
from rosterforge.operators.silver import SILVER_INPUTS, to_silver
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.joins import lookup_join
from rosterforge.schemas import (
    BRONZE,
    FILE,
    FILE_KEY,
    FINGERPRINT,
    PAYLOAD,
    RECORD_KEY,
    ROW,
    RUN,
    VENDOR,
)
from rosterforge.sinks.run_table import RunTable, collect_run_ids
from rosterforge.sinks.warehouse import Warehouse
from rosterforge.sources.delivery import Delivery
from rosterforge.sources.landing import read_delivery, require_folder
from rosterforge.sources.records import parse_blocks

log = logging.getLogger(__name__)


@dataclass
class Load:
    """The load stages of one run. Each overwrites this run's data in one table, leaving other runs intact."""

    delivery: Delivery
    config: FeedConfig
    warehouse: Warehouse
    run: Run
    require_non_empty: bool = True

    def execute(self, resume: bool = False) -> None:
        """Run the stages in order.

        With `resume`, skip the stages completed by a previous attempt at this run, provided that the
        configuration is unchanged and the delivery's files exactly match the stored manifest.
        """
        self.refuse_to_empty_run()
        warehouse = self.warehouse
        warehouse.create_layers()
        stages = (
            (warehouse.configs, self.write_config),
            (warehouse.manifests, self.write_manifest),
            (warehouse.bronze, self.write_bronze),
            (warehouse.payloads, self.write_payloads),
            (warehouse.silver, self.write_silver),
        )
        can_skip = resume and self._inputs_are_unchanged()
        previous_commit_time = 0
        for target, stage in stages:
            commit_time = target.committed_at(self.run.id) if can_skip else None
            # Output committed before the preceding stage's is stale: it predates the last attempt.
            can_skip = commit_time is not None and commit_time >= previous_commit_time
            previous_commit_time = commit_time
            log.info(
                "Run %s: %s %s",
                self.run.id,
                "keeping" if can_skip else "writing",
                target.path,
            )
            if not can_skip:
                stage()

    def append(self) -> None:
        """Idempotently append the delivery to the run, writing the manifest last.

        `ingested_at` is set to the source file's modification time, so it is stable across retries.
        """
        warehouse = self.warehouse
        df = self.staged.withColumn("ingested_at", F.col("modified_at"))
        warehouse.create_layers()
        self.write_config()
        entries = materialize(self.entries)
        file_keys = entries.select(*FILE_KEY)
        append_new_records(warehouse.payloads, df, file_keys)
        append_new_records(
            warehouse.bronze,
            fill_promoted_columns(df, warehouse.bronze.schema),
            file_keys,
        )
        append_new_records(warehouse.silver, to_silver(df, self.config), file_keys)
        existing_entries = warehouse.manifests.read(self.run.id).join(
            entries, FILE, "left_anti"
        )
        warehouse.manifests.write(
            existing_entries.unionByName(entries), self.run, self.delivery.input_dir
        )

    def refuse_to_empty_run(self) -> None:
        """Raise `ConfigError` if an empty delivery would overwrite a run that has records."""
        if (
            not self.warehouse.bronze.read(self.run.id).isEmpty()
            and self.staged.isEmpty()
        ):
            raise ConfigError(
                f"The delivery has no records, so run {self.run.id} is left as it is"
            )

    def write_config(self) -> None:
        """Save the feed configuration used for this run."""
        self.warehouse.configs.write(self.run.id, self.config)

    def write_manifest(self) -> None:
        """Write the fingerprint and row count of every expected file, flagging any that cannot be loaded."""
        self.warehouse.manifests.write(self.entries, self.run, self.delivery.input_dir)

    def write_bronze(self) -> None:
        """Write the records to bronze with canonical column names. Failed files contribute no records."""
        bronze = self.warehouse.bronze
        bronze.replace_run(
            self.run.id, fill_promoted_columns(self.staged, bronze.schema)
        )

    def write_payloads(self) -> None:
        """Write the full payload of each staged record."""
        self.warehouse.payloads.replace_run(self.run.id, self.staged)

    def write_silver(self) -> None:
        """Normalize the stored bronze into silver. A load writes no duplicates, so no shuffle is needed."""
        bronze = self.warehouse.bronze.read(self.run.id)
        self.warehouse.silver.replace_run(self.run.id, to_silver(bronze, self.config))

    def validate(self) -> DataFrame:
        """Reconcile manifest and layer row counts per vendor, and raise `IntegrityError` on a mismatch.

        If all of a vendor's files failed, `passed` is false for that vendor, but no error is raised.
        """
        summary = materialize(summarize_load(*self.warehouse.layers(self.run.id)))
        has_rows = (
            F.greatest("manifest_rows", "bronze_rows", "payload_rows", "silver_rows")
            > 0
        )
        if mismatch := summary.filter(has_rows & ~F.col("passed")).first():
            raise IntegrityError(f"The stored layers disagree: {mismatch.asDict()}")
        return summary

    @property
    def staged(self) -> DataFrame:
        """The delivery's records, with all bronze and payload columns."""
        return self._parsed.filter(F.isnotnull(ROW))

    @property
    def entries(self) -> DataFrame:
        """The delivery's manifest entries."""
        expected = self.delivery.expected
        input_dir = self.delivery.input_dir
        counts = self._parsed.groupBy(*FINGERPRINT.names, "error").agg(
            F.count(ROW).alias("row_count_read")
        )
        return build_manifest(
            expected, counts, self.config, self.run, input_dir, self.require_non_empty
        )

    @cached_property
    def _parsed(self) -> DataFrame:
        """The parsed files, materialized once so that the manifest matches exactly what is loaded."""
        records = parse_blocks(
            self.delivery.expected_blocks(self.config), self.config, keep_empty=True
        )
        columns = dict.fromkeys(
            [*BRONZE.names, *PAYLOAD.names, *FINGERPRINT.names, "error"]
        )
        return materialize(
            stage_records(records, self.config, self.run).select(*columns)
        )

    def _inputs_are_unchanged(self) -> bool:
        if self.warehouse.configs.read(self.run.id) != self.config:
            return False
        keys = [FILE, VENDOR]
        recorded = self.warehouse.manifests.read(self.run.id).select(
            *keys, F.col("sha256").alias("recorded")
        )
        current = self.delivery.expected.join(
            self.delivery.fingerprints(), keys, "left"
        )
        joined = recorded.join(current.fillna({"sha256": ""}), keys, "full")
        return joined.filter(~F.equal_null("recorded", "sha256")).isEmpty()


def load_folder(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    config: FeedConfig,
    run_id: str | None = None,
) -> DataFrame:
    """Load a folder of vendor files and return the summary. Generates a run id if none is given."""
    require_folder(spark, input_dir)
    delivery = read_delivery(spark, input_dir, config)
    return run_load(
        Load(delivery, config, Warehouse(spark, warehouse_dir), Run.named(run_id))
    )


def run_load(load: Load, resume: bool = False) -> DataFrame:
    """Execute or resume a load and validate its output. Returns the summary per vendor."""
    load.execute(resume)
    return load.validate()


def ingest_feeds(load: Load) -> dict[str, int]:
    """Write a delivery to the bronze and payload tables only. Returns the row count per vendor."""
    load.refuse_to_empty_run()
    load.write_bronze()
    load.write_payloads()
    counts = dict(
        load.warehouse.bronze.read(load.run.id).groupBy(VENDOR).count().collect()
    )
    log.info("Run %s: stored %d rows: %s", load.run.id, sum(counts.values()), counts)
    return counts


def store_silver(
    bronze: DataFrame,
    config: FeedConfig,
    warehouse: Warehouse,
    run_id: str | None = None,
) -> int:
    """Normalize one or all runs of `bronze` into the silver table. Returns the number of rows written."""
    if run_id is not None:
        bronze = bronze.filter(F.col(RUN) == run_id)
    silver = to_silver(deduplicate_for_write(bronze.select(*SILVER_INPUTS)), config)
    rows_written = warehouse.silver.replace_runs(silver, source=bronze).count()
    log.info("Wrote %d silver rows", rows_written)
    return rows_written


def append_new_records(layer: RunTable, df: DataFrame, file_keys: DataFrame) -> None:
    """Append the rows whose lineage key is not yet in `layer`. `file_keys` identifies their source files."""
    existing = lookup_join(
        layer.read_runs(collect_run_ids(file_keys)), file_keys, FILE_KEY, "left_semi"
    )
    layer.append(df.join(existing, list(RECORD_KEY), "left_anti"))
