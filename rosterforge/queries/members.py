"""Queries that build the unified member table, report on it and track changes across runs."""

from pyspark.sql import DataFrame, SparkSession

from rosterforge.operators import enrollment, history, unified
from rosterforge.operators.eligibility import accepted_records, judge_records
from rosterforge.operators.integrity import latest_run
from rosterforge.plans import publish
from rosterforge.queries.defaults import new_warehouse
from rosterforge.scale.checkpoints import new_scratch_path
from rosterforge.schemas import RUN
from rosterforge.sinks.formats import save_table
from rosterforge.sources.tables import InputTables, open_tables


def unify_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the unified table: one row per run and eligible member, with three plan slots."""
    tables = open_tables(spark, data_dir)
    return publish.publish_unified(tables.bronze, tables.config, new_warehouse(spark))


def merge_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run in turn into a persistent member table, and return it with current members flagged."""
    tables = open_tables(spark, data_dir)
    warehouse = new_warehouse(spark)
    publish.publish_unified(tables.bronze, tables.config, warehouse)
    publish.merge_unified(warehouse)
    return publish.current_members(warehouse, latest_run(tables.bronze).first()[RUN])


def enrollment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate enrollment per run by plan type, provider, plan and tier, with subtotals."""
    return enrollment.enrollment_rollup(_accepted_records(open_tables(spark, data_dir)))


def employer_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report family composition, dental and vision participation, and median age per run and employer."""
    return enrollment.employer_census(
        unified.members_with_employer(_accepted_records(open_tables(spark, data_dir)))
    )


def employer_roster_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each employer's members as a numbered CSV roster and return the exported rows."""
    tables = open_tables(spark, data_dir)
    return publish.export_rosters(tables.bronze, tables.config, new_warehouse(spark))


def family_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find families with no employee, multiple employees or spouses, or an over-age dependent."""
    return enrollment.family_problems(
        unified.unify_members(_accepted_records(open_tables(spark, data_dir)))
    )


def cross_vendor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose relationship or address differs between vendors."""
    return enrollment.cross_vendor_conflicts(
        _accepted_records(open_tables(spark, data_dir))
    )


def member_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members added, terminated or changed between consecutive runs."""
    tables = open_tables(spark, data_dir)
    return history.member_changes(
        unified.unify_members(_accepted_records(tables)), tables.bronze
    )


def coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return coverage spans per member and plan, with their start and end runs."""
    tables = open_tables(spark, data_dir)
    spans = history.coverage_spans(_accepted_records(tables), tables.bronze)
    return save_table(spans, new_scratch_path(spark, "coverage-history"))


def coverage_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coverage gaps where a member lost a plan type and regained it in a later run."""
    tables = open_tables(spark, data_dir)
    return history.coverage_lapses(_accepted_records(tables), tables.bronze)


def record_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vendor's new, returning, unchanged and removed records since its previous run."""
    return history.record_delta(open_tables(spark, data_dir).bronze)


def rejection_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report members' eligibility outcome transitions between runs, per vendor."""
    tables = open_tables(spark, data_dir)
    return history.rejection_transitions(
        judge_records(tables.bronze, tables.config), tables.bronze
    )


def roster_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag employers with a large drop in a feed's members, e.g. after a truncated or missing file."""
    return history.roster_drop_alerts(open_tables(spark, data_dir).bronze)


def _accepted_records(tables: InputTables) -> DataFrame:
    return accepted_records(tables.bronze, tables.config)
