"""Queries that apply the eligibility rules, individually or together, and report on their outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.config import DEFAULT_POLICY
from rosterforge.operators import copies, outcomes, rules
from rosterforge.operators.copies import distinct_records
from rosterforge.operators.eligibility import judge_records, filter_by_outcome
from rosterforge.operators.silver import normalize_dates
from rosterforge.plans import publish
from rosterforge.queries.defaults import new_warehouse
from rosterforge.schemas import LINEAGE_KEY, MEMBER, PLAN_COLUMNS
from rosterforge.sources.tables import InputTables, open_tables


def apply_eligibility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's member and outcome: accepted, or the first rejection reason."""
    return _evaluated_records(open_tables(spark, data_dir)).select(
        *LINEAGE_KEY, MEMBER, "plan_type", "outcome"
    )


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank records with identical content within each run and identify the one to keep."""
    return copies.dedupe_records(open_tables(spark, data_dir).bronze)


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each record's missing or invalid required fields."""
    tables = open_tables(spark, data_dir)
    return rules.required_field_problems(tables.bronze, tables.config)


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the status rule, returning each record's boolean status and an `is_kept` flag."""
    records = distinct_records(open_tables(spark, data_dir).bronze, "is_active_raw")
    return _with_is_kept(rules.filter_active(records, DEFAULT_POLICY))


def filter_adults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the age rule, returning each record's birth date and an `is_kept` flag."""
    tables = open_tables(spark, data_dir)
    records = normalize_dates(distinct_records(tables.bronze, "dob_raw"), tables.config)
    return _with_is_kept(rules.filter_adults(records, DEFAULT_POLICY))


def resolve_plan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single plan retained per member, run and plan type."""
    return _retained_plans(open_tables(spark, data_dir)).select(
        *LINEAGE_KEY, MEMBER, "plan_type", *PLAN_COLUMNS
    )


def require_medical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained plans, marked accepted if the member has a medical plan and rejected otherwise."""
    return _retained_plans(open_tables(spark, data_dir)).select(
        *LINEAGE_KEY, MEMBER, "plan_type", "outcome"
    )


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return accepted and rejected record counts by run, vendor and reason."""
    tables = open_tables(spark, data_dir)
    return publish.publish_rejection_report(
        tables.bronze, tables.config, new_warehouse(spark)
    )


def rejected_record_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each rejected record with its reason and source row, and return the exported rows."""
    tables = open_tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    return publish.export_rejected_records(
        tables.bronze, tables.payloads, tables.config, warehouse
    )


def minors_aging_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """List members rejected as underage, with the date each reaches the minimum age."""
    return outcomes.minors_aging_in(_evaluated_records(open_tables(spark, data_dir)))


def plan_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List members with multiple enrollments in a plan type, along with the retained plan."""
    return outcomes.plan_conflicts(_evaluated_records(open_tables(spark, data_dir)))


def standalone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List members with only non-medical plans, and whether a medical plan was rejected or never sent."""
    return outcomes.standalone_coverage(
        _evaluated_records(open_tables(spark, data_dir))
    )


def member_lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each unified member back to all their source records, payloads and file fingerprints."""
    tables = open_tables(spark, data_dir)
    return outcomes.member_lineage(
        _evaluated_records(tables), tables.payloads, tables.read("manifest_entries")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted sample of 25 records per run, vendor and outcome."""
    return outcomes.audit_sample(_evaluated_records(open_tables(spark, data_dir)))


def _evaluated_records(tables: InputTables) -> DataFrame:
    return judge_records(tables.bronze, tables.config)


def _retained_plans(tables: InputTables) -> DataFrame:
    return filter_by_outcome(
        _evaluated_records(tables), rules.ACCEPTED, rules.NO_MEDICAL
    )


def _with_is_kept(records: DataFrame) -> DataFrame:
    return records.withColumn("is_kept", F.isnull("outcome")).drop("outcome")
