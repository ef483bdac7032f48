"""Apply the eligibility rules to bronze and publish members, reports and exports.

Each job overwrites its output for the given runs and returns the stored result.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.config import DEFAULT_POLICY, EligibilityPolicy, FeedConfig, Run
from rosterforge.errors import IntegrityError
from rosterforge.functions.expressions import total
from rosterforge.operators.constraints import UNIFIED_CONSTRAINTS, enforce_constraints
from rosterforge.operators.copies import count_records
from rosterforge.operators.eligibility import (
    accepted_records,
    reevaluate_merged_members,
    judge_records,
    filter_by_outcome,
)
from rosterforge.operators.enrollment import employer_rosters
from rosterforge.operators.integrity import FAULT_COUNTS, count_faults
from rosterforge.operators.linkage import confirmed_merges
from rosterforge.operators.outcomes import rejected_records, rejection_report
from rosterforge.operators.quality import sample_normalized
from rosterforge.operators.rules import ACCEPTED
from rosterforge.operators.unified import (
    UNIFIED_INPUTS,
    members_with_employer,
    unify_members,
)
from rosterforge.plans.load import Load
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.joins import lookup_join
from rosterforge.schemas import LINEAGE_KEY, MEMBER, RUN
from rosterforge.sinks.run_table import collect_run_ids
from rosterforge.sinks.warehouse import Layers, Warehouse
from rosterforge.sources.landing import read_delivery, require_folder


def deliver_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    config: FeedConfig,
    run_id: str | None = None,
    as_of: date = DEFAULT_POLICY.as_of,
) -> DataFrame:
    """Run `deliver_unified` on a folder of vendor files. Generates a run id if none is given."""
    require_folder(spark, input_dir)
    delivery = read_delivery(spark, input_dir, config)
    load = Load(delivery, config, Warehouse(spark, output_dir), Run.named(run_id))
    return deliver_unified(load, EligibilityPolicy(as_of=as_of))


def deliver_unified(
    load: Load, policy: EligibilityPolicy = DEFAULT_POLICY, resume: bool = False
) -> DataFrame:
    """Load vendor files, then publish the unified table and rejection report. Returns the run's members."""
    load.execute(resume)
    validate_and_publish_run(load.warehouse, load.run.id, load.config, policy)
    return load.warehouse.unified.read(load.run.id)


def validate_and_publish_run(
    warehouse: Warehouse,
    run_id: str,
    config: FeedConfig,
    policy: EligibilityPolicy = DEFAULT_POLICY,
) -> None:
    """Reconcile a stored run's layers, then call `publish_runs`. Raises `IntegrityError` on a mismatch."""
    layers = warehouse.layers(run_id)
    check = count_faults(*layers).first()
    if check and any(check[name] for name in FAULT_COUNTS):
        raise IntegrityError(f"The stored layers disagree: {check.asDict()}")
    publish_runs(
        layers.bronze,
        [run_id],
        config,
        warehouse,
        policy,
        check["records"] if check else 0,
    )


def publish_validated_runs(
    layers: Layers,
    config: FeedConfig,
    warehouse: Warehouse,
    policy: EligibilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the non-empty runs that pass validation, leaving existing output for other runs intact.

    Stores each run's validation results with a sample of each vendor's records. Returns each run's counts,
    `published` flag, `members` count and `serving_run_id` (the latest published run at or before it).
    """
    is_valid = (F.col("records") > 0) & (F.greatest(*FAULT_COUNTS) == 0)
    checks = materialize(count_faults(*layers).withColumn("published", is_valid))
    sampled = sample_normalized(layers.silver)
    sample = F.sort_array(F.collect_list(F.struct(*sampled.drop(RUN).columns))).alias(
        "sample"
    )
    warehouse.validations.replace_runs(
        checks.join(sampled.groupBy(RUN).agg(sample), RUN, "left"), checks
    )

    valid_run_counts = dict(checks.filter("published").select(RUN, "records").collect())
    bronze = layers.bronze.filter(F.col(RUN).isin(list(valid_run_counts)))
    publish_runs(
        bronze,
        list(valid_run_counts),
        config,
        warehouse,
        policy,
        sum(valid_run_counts.values()),
    )
    member_counts = (
        warehouse.unified.read_runs(list(valid_run_counts))
        .groupBy(RUN)
        .agg(F.count("*").alias("members"))
    )
    published_runs = F.lit(warehouse.unified.run_ids()).cast("array<string>")
    serving_run = F.array_max(
        F.filter(published_runs, lambda run_id: run_id <= F.col(RUN))
    )
    return (
        checks.join(member_counts, RUN, "left")
        .fillna({"members": 0})
        .withColumn("serving_run_id", serving_run)
    )


def serving_members(warehouse: Warehouse) -> DataFrame:
    """Return the members of the latest published run, ordered by run id."""
    return warehouse.unified.read_runs(warehouse.unified.run_ids()[-1:])


def publish_runs(
    bronze: DataFrame,
    run_ids: Sequence[str],
    config: FeedConfig,
    warehouse: Warehouse,
    policy: EligibilityPolicy = DEFAULT_POLICY,
    records: int | None = None,
) -> None:
    """Evaluate eligibility once for the given runs, then write their rejection report followed by members.

    Nothing is written unless the report total equals `records`, which defaults to the bronze record count.
    """
    evaluated = materialize(_evaluate_for_publish(bronze, config, policy))
    records = count_records(bronze).first()["records"] if records is None else records
    report = _build_validated_report(evaluated, records)
    members = build_validated_members(filter_by_outcome(evaluated, ACCEPTED))
    warehouse.rejection_report.replace_listed_runs(report, run_ids)
    warehouse.unified.replace_listed_runs(members, run_ids)


def publish_unified(
    bronze: DataFrame,
    config: FeedConfig,
    warehouse: Warehouse,
    policy: EligibilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the unified table for the runs in `bronze`, unless a constraint would be violated."""
    run_ids = collect_run_ids(bronze)
    warehouse.unified.replace_listed_runs(
        build_validated_members(accepted_records(bronze, config, policy)), run_ids
    )
    return warehouse.unified.read_runs(run_ids)


def apply_steward_decisions(
    bronze: DataFrame,
    reviews: DataFrame,
    config: FeedConfig,
    warehouse: Warehouse,
    policy: EligibilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the unified table, merging steward-confirmed duplicate members in every run.

    Also stores the mapping from member ids to merged ids. Returns the merged members' records with their
    outcomes before and after the merge.
    """
    merges = warehouse.replace_table(
        "member_merges", confirmed_merges(reviews, bronze, config)
    )
    evaluated = materialize(
        lookup_join(_evaluate_for_publish(bronze, config, policy), merges, [MEMBER])
    )
    is_merged = F.isnotnull("merged_id")
    before = evaluated.filter(is_merged).withColumn(
        "before", F.struct(MEMBER, "outcome")
    )
    merged = materialize(
        reevaluate_merged_members(before.withColumn(MEMBER, F.col("merged_id")))
    )
    all_records = evaluated.filter(~is_merged).unionByName(merged.drop("before"))
    warehouse.unified.replace_listed_runs(
        build_validated_members(filter_by_outcome(all_records, ACCEPTED)),
        collect_run_ids(bronze),
    )
    return merged.select(
        *LINEAGE_KEY,
        F.col("before")[MEMBER].alias(MEMBER),
        "merged_id",
        F.col("before")["outcome"].alias("old_outcome"),
        F.col("outcome").alias("new_outcome"),
    )


def publish_rejection_report(
    bronze: DataFrame,
    config: FeedConfig,
    warehouse: Warehouse,
    policy: EligibilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write counts by vendor and outcome for the runs in `bronze`, if they reconcile with the input count."""
    input_count = count_records(bronze).first()["records"]
    report = _build_validated_report(judge_records(bronze, config, policy), input_count)
    return warehouse.rejection_report.replace_runs(report, source=bronze)


def export_rejected_records(
    bronze: DataFrame,
    payloads: DataFrame,
    config: FeedConfig,
    warehouse: Warehouse,
    policy: EligibilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Quarantine rejected records as JSON Lines, one folder per run and vendor, for return to the vendor."""
    rejected = rejected_records(judge_records(bronze, config, policy), payloads)
    return warehouse.quarantine.replace_runs(rejected, source=bronze)


def export_rosters(
    bronze: DataFrame,
    config: FeedConfig,
    warehouse: Warehouse,
    policy: EligibilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write each run's numbered rosters as CSV, ordered by employer."""
    members = members_with_employer(accepted_records(bronze, config, policy))
    return warehouse.rosters.replace_runs(employer_rosters(members), source=bronze)


def merge_unified(warehouse: Warehouse) -> list[str]:
    """Upsert published runs one at a time into the cumulative member table. Returns newly merged run ids.

    Republished runs are merged again. Members are never deleted.
    """
    applied_changes = warehouse.members.applied()
    merged_runs = []
    for run_id in warehouse.unified.run_ids():
        change_id = f"{run_id}_{warehouse.unified.version(run_id)}"
        if change_id not in applied_changes:
            members = warehouse.unified.read(run_id)
            warehouse.members.upsert(
                change_id, members.withColumn("first_run_id", F.col(RUN))
            )
            merged_runs.append(run_id)
    return merged_runs


def current_members(warehouse: Warehouse, latest_run_id: str | None) -> DataFrame:
    """Return the cumulative member table, with `is_current` false for members absent from the latest run."""
    return warehouse.members.read().withColumn(
        "is_current", F.col(RUN).eqNullSafe(latest_run_id)
    )


def build_validated_members(accepted: DataFrame) -> DataFrame:
    """Build unified rows from accepted records. Raises `IntegrityError` on a constraint violation."""
    members = materialize(unify_members(accepted))
    enforce_constraints(members, UNIFIED_CONSTRAINTS)
    return members


def _evaluate_for_publish(
    bronze: DataFrame, config: FeedConfig, policy: EligibilityPolicy
) -> DataFrame:
    """Evaluate eligibility and select only the columns needed for members and reports."""
    return judge_records(bronze, config, policy).select(*UNIFIED_INPUTS, "outcome")


def _build_validated_report(evaluated: DataFrame, input_count: int) -> DataFrame:
    report = materialize(rejection_report(evaluated))
    reported_count = report.agg(total("record_count")).first()[0]
    if reported_count != input_count:
        raise IntegrityError(
            f"{input_count} records came in, but {reported_count} were accepted or rejected"
        )
    return report
