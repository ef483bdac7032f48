"""Handlers for the `cli` subcommands. Each raises an exception if its job or check fails."""

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rosterforge import paths
from rosterforge.config import EligibilityPolicy, FeedConfig, Run
from rosterforge.errors import ConfigError, IntegrityError
from rosterforge.operators.quality import sample_normalized
from rosterforge.plans import maintenance
from rosterforge.plans import publish as publishing
from rosterforge.plans.audit import audit_warehouse, latest_run_id, validate_warehouse
from rosterforge.plans.load import Load, run_load, store_silver
from rosterforge.queries.catalog import all_queries
from rosterforge.scale.checkpoints import materialize
from rosterforge.schemas import (
    EXPECTED_FILES,
    FILE,
    LINEAGE_KEY,
    MATCH_REVIEWS,
    RUN,
    VENDOR,
)
from rosterforge.sinks.formats import reader, save_table
from rosterforge.sinks.run_table import collect_run_ids
from rosterforge.sinks.warehouse import Warehouse
from rosterforge.sources.feed_files import config_from_yaml
from rosterforge.sources.landing import read_delivery, require_folder
from rosterforge.sources.tables import InputTables
from rosterforge.streaming import follow, ingest, monitors
from rosterforge.streaming.job import PollingJob

PUBLISHERS = {
    "unified": publishing.publish_unified,
    "rejections": publishing.publish_rejection_report,
    "quarantine": publishing.export_rejected_records,
    "rosters": publishing.export_rosters,
}
STREAMED_TABLES = ("silver", "unified", "coverage", "scorecard", "register", "pairings")


def load(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of vendor files into the manifest, bronze, payload and silver tables, with validation."""
    job = _build_load(Warehouse(spark, args.warehouse), args)
    _show(run_load(job, _should_resume(args)).orderBy(VENDOR), args)
    _show_failed_files(job, args)


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of vendor files, then publish the unified members and the rejection report."""
    job = _build_load(Warehouse(spark, args.warehouse, args.format), args)
    publishing.deliver_unified(job, _build_policy(args), _should_resume(args))
    _show(
        job.warehouse.rejection_report.read(job.run.id).orderBy(VENDOR, "outcome"), args
    )
    _show_failed_files(job, args)


def onboard(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of vendor files and compare outcome counts before and after adding a new vendor."""
    job = _build_load(Warehouse(spark, args.warehouse), args)
    feed = job.config.feed(args.vendor)
    codes = job.config.relationship_codes.get(args.vendor, {})
    if feed is None:
        raise ConfigError(f"{args.vendor} is not configured in {args.feeds}")
    baseline_job = replace(job, config=job.config.without_feed(args.vendor))
    _show(
        maintenance.onboard_vendor(
            baseline_job, feed, codes, _build_policy(args)
        ).orderBy(VENDOR, "outcome"),
        args,
    )


def silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver from the stored bronze table."""
    warehouse = Warehouse(spark, args.warehouse)
    row_count = store_silver(
        warehouse.bronze.read(args.run_id), _load_config(spark, args), warehouse
    )
    print(f"{row_count} silver rows written")


def validate(spark: SparkSession, args: Namespace) -> None:
    """Check that bronze, payloads and silver contain the same rows, and show a sample."""
    warehouse = Warehouse(spark, args.warehouse)
    run_id = None if args.all_runs else args.run_id or latest_run_id(warehouse)
    report = materialize(validate_warehouse(warehouse, run_id))
    _show(report.orderBy(RUN), args)
    print("Raw values beside normalized ones")
    _show(sample_normalized(warehouse.silver.read(run_id)).orderBy(*LINEAGE_KEY), args)
    if args.run_id and report.isEmpty():
        raise IntegrityError(f"Nothing is stored of run {args.run_id}")
    if failed_run_ids := collect_run_ids(report.filter("NOT passed")):
        raise IntegrityError(
            f"The layers disagree in {', '.join(sorted(failed_run_ids))}"
        )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Report missing fields, normalization rates, relationship codes, statuses and birth dates."""
    reports = audit_warehouse(
        Warehouse(spark, args.warehouse), _load_config(spark, args), args.run_id
    )
    for name, report in reports.items():
        print(name)
        _show(report, args, args.output and f"{args.output}/{name}")


def publish(spark: SparkSession, args: Namespace) -> None:
    """Apply eligibility rules to bronze and write members, rejection counts, quarantined records or rosters."""
    warehouse = Warehouse(spark, args.warehouse, args.format)
    inputs = [warehouse.bronze.read(args.run_id)]
    if args.product == "quarantine":
        inputs.append(warehouse.payloads.read(args.run_id))
    published_df = PUBLISHERS[args.product](
        *inputs, _load_config(spark, args), warehouse, _build_policy(args)
    )
    print(f"{published_df.count()} rows written")


def release(spark: SparkSession, args: Namespace) -> None:
    """Publish members and rejection counts only for runs that pass cross-layer validation."""
    warehouse = Warehouse(spark, args.warehouse, args.format)
    run_id = (
        None
        if args.all_runs
        else args.run_id or max(warehouse.bronze.run_ids(), default=None)
    )
    layers = warehouse.layers(run_id)
    config = _load_config(spark, args)
    report = publishing.publish_validated_runs(
        layers, config, warehouse, _build_policy(args)
    )
    _show(report.orderBy(RUN), args)
    if args.run_id and report.isEmpty():
        raise IntegrityError(f"Nothing is stored of run {args.run_id}")
    if unpublished_run_ids := collect_run_ids(report.filter("NOT published")):
        raise IntegrityError(f"Withheld: {', '.join(sorted(unpublished_run_ids))}")


def verdicts(spark: SparkSession, args: Namespace) -> None:
    """Republish members for all runs, merging matches confirmed by data stewards."""
    warehouse = Warehouse(spark, args.warehouse, args.format)
    reviews_reader = reader(spark, MATCH_REVIEWS)
    inputs = (
        warehouse.bronze.read(),
        reviews_reader.load(args.reviews),
        _load_config(spark, args),
    )
    _show(
        publishing.apply_steward_decisions(*inputs, warehouse, _build_policy(args)),
        args,
        args.output,
    )


def retract(spark: SparkSession, args: Namespace) -> None:
    """Remove files loaded in error from all layers and list the affected members."""
    warehouse = Warehouse(spark, args.warehouse, args.format)
    files_df = spark.read.parquet(args.files)
    _show(
        maintenance.retract_files(
            warehouse, files_df, _load_config(spark, args), _build_policy(args)
        ),
        args,
        args.output,
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge published runs into the persistent member table."""
    merged_runs = publishing.merge_unified(
        Warehouse(spark, args.warehouse, args.format)
    )
    print(f"{len(merged_runs)} runs merged")


def replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bronze from the stored payloads using the current mappings, and list the changes."""
    warehouse = Warehouse(spark, args.warehouse)
    config = _load_config(spark, args)
    bronze_df = warehouse.bronze.read(args.run_id)
    payloads_df = warehouse.payloads.read(args.run_id)
    changes_df = maintenance.replay_bronze(
        bronze_df, payloads_df, config, warehouse.bronze
    )
    _save_run_config(warehouse, config, collect_run_ids(payloads_df))
    _show(changes_df, args, args.output)


def restate(spark: SparkSession, args: Namespace) -> None:
    """Apply the current relationship codes to the silver table, and list the changes."""
    warehouse = Warehouse(spark, args.warehouse)
    config = _load_config(spark, args)
    changes_df = maintenance.restate_silver(warehouse.silver, config)
    _save_run_config(warehouse, config, warehouse.silver.run_ids())
    _show(changes_df, args, args.output)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Rewrite bronze to remove duplicates caused by retried appends."""
    bronze = Warehouse(spark, args.warehouse).bronze
    _show(
        maintenance.deduplicate_bronze(bronze.read(args.run_id), bronze).orderBy(
            RUN, VENDOR
        ),
        args,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files written by streams to bronze, payloads and silver. Stop the streams first."""
    warehouse = Warehouse(spark, args.warehouse)
    for layer in ("bronze", "payloads", "silver"):
        print(layer)
        _show(
            maintenance.compact_files(getattr(warehouse, layer), args.run_id).orderBy(
                RUN, VENDOR
            ),
            args,
        )


def promote(spark: SparkSession, args: Namespace) -> None:
    """Promote an unmapped field to a bronze column for both existing and future runs."""
    bronze = Warehouse(spark, args.warehouse).bronze
    maintenance.promote_field(bronze.read(), args.field, args.column, bronze)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest files from a folder into the warehouse as they arrive, each exactly once."""
    warehouse = Warehouse(spark, args.warehouse, args.format)
    policy = _build_policy(args) if args.publish else None
    config = _load_config(spark, args)
    run = Run.named(args.run_id)
    _run_stream(ingest.ingest_folder(args.input, config, run, warehouse, policy), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep silver, the unified table or a monitor in sync with bronze."""
    warehouse = Warehouse(spark, args.warehouse)
    config = _load_config(spark, args)
    policy = _build_policy(args)
    bronze_df = warehouse.bronze.stream()
    payloads_df = warehouse.payloads.stream()
    monitor_factories = {
        "coverage": lambda folder: monitors.track_current_coverage(
            bronze_df, config, folder, policy
        ),
        "scorecard": lambda folder: monitors.hourly_scorecard(
            bronze_df, config, folder
        ),
        "register": lambda folder: monitors.register_source_rows(bronze_df, folder),
        "pairings": lambda folder: monitors.reconcile_payloads(
            bronze_df, payloads_df, folder
        ),
    }
    match args.table:
        case "silver":
            job = follow.sync_silver(warehouse, config)
        case "unified":
            job = follow.sync_unified(warehouse, config, policy)
        case name:
            job = follow.sync_monitor(
                warehouse, monitor_factories[name], f"{warehouse.path}/monitors/{name}"
            )
    _run_stream(job, args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a warehouse or a folder of Parquet tables."""
    _show(all_queries()[args.name](spark, args.tables), args, args.output)


def _load_config(spark: SparkSession, args: Namespace) -> FeedConfig:
    if args.feeds is None:
        return Warehouse(spark, args.warehouse).configs.latest()
    if paths.exists(spark, f"{args.feeds}/feed_specs.parquet"):
        return InputTables(spark, args.feeds).config
    return config_from_yaml(args.feeds)


def _build_policy(args: Namespace) -> EligibilityPolicy:
    return EligibilityPolicy(as_of=args.as_of, min_age=args.min_age)


def _should_resume(args: Namespace) -> bool:
    if args.resume and not args.run_id:
        raise ConfigError("--resume needs the --run-id of the run to finish")
    return args.resume


def _build_load(warehouse: Warehouse, args: Namespace) -> Load:
    spark = warehouse.spark
    require_folder(spark, args.input)
    config = _load_config(spark, args)
    expected_files_df = (
        reader(spark, EXPECTED_FILES).load(args.expected) if args.expected else None
    )
    delivery = read_delivery(spark, args.input, config, expected_files_df)
    return Load(
        delivery,
        config,
        warehouse,
        Run.named(args.run_id),
        require_non_empty=not args.allow_empty,
    )


def _run_stream(job: PollingJob, args: Namespace) -> None:
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        print(f"{job.catch_up().count()} rows stored")


def _save_run_config(
    warehouse: Warehouse, config: FeedConfig, run_ids: list[str]
) -> None:
    """Save the configuration for each run so that later commands default to it."""
    for run_id in run_ids:
        warehouse.configs.write(run_id, config)


def _show_failed_files(job: Load, args: Namespace) -> None:
    failed_files_df = job.warehouse.manifests.read(job.run.id).filter(
        "failure IS NOT NULL"
    )
    if not failed_files_df.isEmpty():
        print("Files that were not loaded")
        _show(failed_files_df.select(VENDOR, FILE, "error").orderBy(VENDOR, FILE), args)


def _show(report: DataFrame, args: Namespace, output_path: str | None = None) -> None:
    (save_table(report, output_path) if output_path else report).show(
        args.show, truncate=False
    )
