"""Reports on eligibility outcomes and rejection reasons. `evaluated` comes from `eligibility.judge_records`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.config import DEFAULT_POLICY, EligibilityPolicy
from rosterforge.functions.dates import date_at_age
from rosterforge.operators.eligibility import filter_by_outcome
from rosterforge.operators.manifest import SUCCESS
from rosterforge.operators.rules import ACCEPTED, NO_MEDICAL, PLAN_CONFLICT, UNDER_18
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.groups import top_per_group
from rosterforge.scale.joins import skewed_join, union_by_name
from rosterforge.scale.numbering import add_group_row_numbers
from rosterforge.schemas import (
    FILE,
    FILE_KEY,
    LINEAGE_KEY,
    MEMBER,
    PLAN_COLUMNS,
    POSITION_COLUMNS,
    QUARANTINE,
    RECORD_KEY,
    ROW,
    RUN,
    VENDOR,
)


def rejection_report(evaluated: DataFrame) -> DataFrame:
    """Count records and members by run, vendor and outcome, with each outcome's share of the vendor's records."""
    counts = evaluated.groupBy(RUN, VENDOR, "outcome").agg(
        F.count("*").alias("record_count"),
        F.count_distinct(MEMBER).alias("member_count"),
    )
    vendor_total = F.sum("record_count").over(Window.partitionBy(RUN, VENDOR))
    return counts.withColumn("share", F.col("record_count") / vendor_total)


def compare_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare record counts by vendor and outcome between two evaluations of the same delivery."""
    inputs = {"records_before": before, "records_after": after}
    records = union_by_name(
        df.select(VENDOR, "outcome", F.lit(1).alias(name))
        for name, df in inputs.items()
    )
    return records.groupBy(VENDOR, "outcome").agg(
        *(F.count(name).alias(name) for name in inputs)
    )


def rejected_records(evaluated: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return each rejected record with its rejection reason and, if available, its raw payload."""
    rejected = evaluated.filter(F.col("outcome") != ACCEPTED).withColumnRenamed(
        "outcome", "reason"
    )
    raw_payloads = payloads.select(*LINEAGE_KEY, "raw_payload_json")
    return rejected.join(raw_payloads, list(RECORD_KEY), "left").select(
        *QUARANTINE.names
    )


def minors_aging_in(
    evaluated: DataFrame, policy: EligibilityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return underage members born by the as-of date, with the date each reaches the minimum age."""
    as_of = F.lit(policy.as_of)
    minors = filter_by_outcome(evaluated, UNDER_18).filter(F.col("dob_norm") <= as_of)
    members = minors.groupBy(RUN, MEMBER, F.col("dob_norm").alias("dob")).agg(
        F.count("*").alias("records"),
        F.bool_or(F.col("plan_type") == "medical").alias("has_medical"),
    )
    eligible_from = date_at_age("dob", policy.min_age)
    return members.select(
        RUN,
        MEMBER,
        "dob",
        eligible_from.alias("eligible_from"),
        F.datediff(eligible_from, as_of).alias("days_to_wait"),
        "records",
        "has_medical",
    )


def plan_conflicts(evaluated: DataFrame) -> DataFrame:
    """Return members enrolled more than once in a plan type, along with the retained record."""
    enrollment_key = (RUN, MEMBER, "plan_type")
    plans = filter_by_outcome(evaluated, ACCEPTED, NO_MEDICAL, PLAN_CONFLICT)
    plans = materialize(
        plans.select(*enrollment_key, *POSITION_COLUMNS, *PLAN_COLUMNS, "outcome")
    )
    conflict_keys = (
        filter_by_outcome(plans, PLAN_CONFLICT).select(*enrollment_key).distinct()
    )
    candidates = skewed_join(plans, conflict_keys, enrollment_key, "left_semi")
    retained_record = F.min(F.struct(*POSITION_COLUMNS, "plan_id"))
    return candidates.groupBy(*enrollment_key).agg(
        F.count("*").alias("candidates"),
        F.count_distinct(VENDOR).alias("vendor_count"),
        F.count_distinct(F.struct(*PLAN_COLUMNS)).alias("plan_count"),
        retained_record[VENDOR].alias("kept_vendor"),
        retained_record[FILE].alias("kept_file"),
        retained_record[ROW].alias("kept_row"),
        retained_record["plan_id"].alias("kept_plan_id"),
    )


def standalone_coverage(evaluated: DataFrame) -> DataFrame:
    """Return members rejected for lacking a medical plan, with the cause and the last run in which they had one."""
    outcome = F.col("outcome")
    is_medical = F.col("plan_type") == "medical"
    records = evaluated.filter(is_medical | (outcome == NO_MEDICAL))
    records = materialize(records.select(MEMBER, *LINEAGE_KEY, "plan_type", outcome))
    members_without_medical = (
        filter_by_outcome(records, NO_MEDICAL).select(MEMBER).distinct()
    )
    history = skewed_join(records, members_without_medical, [MEMBER], "left_semi")

    # At most one record per plan type is NO_MEDICAL, so the collected list stays small for any member.
    members = history.groupBy(MEMBER, RUN).agg(
        F.sort_array(
            F.collect_list(F.when(outcome == NO_MEDICAL, F.col("plan_type")))
        ).alias("plan_types"),
        F.min_by(outcome, F.when(is_medical, F.struct(*POSITION_COLUMNS))).alias(
            "cause"
        ),
        F.max(F.when(outcome == ACCEPTED, F.col(RUN))).alias("covered_in"),
    )
    prior_runs_window = (
        Window.partitionBy(MEMBER)
        .orderBy(RUN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_last_medical = members.withColumn(
        "last_medical_run_id", F.max("covered_in").over(prior_runs_window)
    )
    return with_last_medical.filter(F.size("plan_types") > 0).select(
        RUN,
        MEMBER,
        F.array_join("plan_types", ",").alias("plan_types"),
        F.coalesce("cause", F.lit("NO_RECORD")).alias("cause"),
        "last_medical_run_id",
    )


def member_lineage(
    evaluated: DataFrame, payloads: DataFrame, manifest_entries: DataFrame
) -> DataFrame:
    """Number all records of each unified member and flag whether each traces to a payload and a loaded file."""
    member_key = (MEMBER, RUN)
    is_accepted_medical = (F.col("outcome") == ACCEPTED) & (
        F.col("plan_type") == "medical"
    )
    records = materialize(
        evaluated.select(
            *LINEAGE_KEY, MEMBER, "outcome", is_accepted_medical.alias("is_unifying")
        )
    )
    records = skewed_join(
        records,
        records.filter("is_unifying").select(*member_key),
        member_key,
        "left_semi",
    )
    numbered = add_group_row_numbers(records, member_key, POSITION_COLUMNS)

    payload_keys = payloads.select(*LINEAGE_KEY, F.lit(True).alias("has_payload"))
    with_payload_flag = numbered.join(payload_keys, list(RECORD_KEY), "left").fillna(
        {"has_payload": False}
    )
    files = manifest_entries.select(*FILE_KEY, "sha256", "status")
    return skewed_join(with_payload_flag, files, FILE_KEY).select(
        *LINEAGE_KEY,
        MEMBER,
        F.col("row_no").alias("trace_no"),
        "outcome",
        "has_payload",
        F.col("sha256").alias("file_sha256"),
        F.col("status").alias("file_status"),
        (F.col("has_payload") & F.col("status").eqNullSafe(SUCCESS)).alias(
            "fully_traced"
        ),
    )


def audit_sample(evaluated: DataFrame, sample_size: int = 25) -> DataFrame:
    """Return a deterministic sample stratified by run, vendor and outcome, with sampling weights."""
    stratum_key = (RUN, VENDOR, "outcome")
    records = materialize(evaluated.select(*LINEAGE_KEY, "outcome"))
    hashed = records.withColumn("ticket", F.sha2(F.concat_ws("|", *LINEAGE_KEY), 256))
    sample = top_per_group(hashed, stratum_key, ["ticket"], sample_size, rank="draw_no")
    stratum_sizes = records.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_records")
    )
    weight = F.col("stratum_records") / F.least("stratum_records", F.lit(sample_size))
    return sample.join(stratum_sizes, list(stratum_key)).select(
        *LINEAGE_KEY, "outcome", "draw_no", "stratum_records", weight.alias("weight")
    )
