"""The unified table: one row per run and eligible member, with columns for each plan type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.functions.text import normalize_employer_id, strip
from rosterforge.operators.identity import family_id
from rosterforge.operators.rules import MEMBER_RUN_KEY
from rosterforge.schemas import (
    ADDRESS_COLUMNS,
    PLAN_COLUMNS,
    PLAN_TYPES,
    POSITION_COLUMNS,
    UNIFIED,
)

# The columns that `unify_members` reads from an evaluated record.
UNIFIED_INPUTS = (
    *MEMBER_RUN_KEY,
    *POSITION_COLUMNS,
    *ADDRESS_COLUMNS,
    *PLAN_COLUMNS,
    "plan_type",
    "subscriber_id_raw",
    "first_name_raw",
    "last_name_raw",
    "dob_norm",
    "relationship_norm",
)


def unify_members(accepted: DataFrame) -> DataFrame:
    """Merge each member's `eligibility.accepted_records` into one row of the unified table."""
    return _merge_plans_into_medical_record(accepted).select(*UNIFIED.names)


def members_with_employer(accepted: DataFrame) -> DataFrame:
    """Return the unified table plus `employer`, the first non-null group id in a member's accepted records."""
    employer = normalize_employer_id("group_id_raw")
    first_employer = F.min_by(
        employer, F.when(employer.isNotNull(), F.struct(*POSITION_COLUMNS))
    )
    with_employer = accepted.withColumn(
        "employer", first_employer.over(Window.partitionBy(*MEMBER_RUN_KEY))
    )
    return _merge_plans_into_medical_record(with_employer).select(
        *UNIFIED.names, "employer"
    )


def _merge_plans_into_medical_record(accepted: DataFrame) -> DataFrame:
    """Pivot plans onto the medical record, which supplies demographics. Each member has exactly one."""
    member_window = Window.partitionBy(*MEMBER_RUN_KEY)
    window_columns = {
        "positions": F.collect_list(F.concat_ws(":", *POSITION_COLUMNS)).over(
            member_window
        )
    }
    output_columns = {
        "family_id": family_id(),
        "relationship": F.col("relationship_norm"),
        "first_name": strip("first_name_raw"),
        "last_name": strip("last_name_raw"),
        "dob": F.col("dob_norm"),
        "source_lineage": F.array_join(F.sort_array("positions"), ";"),
    }
    for plan_type in PLAN_TYPES:
        plan = F.when(F.col("plan_type") == plan_type, F.struct(*PLAN_COLUMNS))
        window_columns[plan_type] = F.first(plan, ignorenulls=True).over(member_window)
        output_columns |= {
            f"{plan_type}_{name}": F.col(plan_type)[name] for name in PLAN_COLUMNS
        }
    return (
        accepted.withColumns(window_columns)
        .filter(F.col("plan_type") == "medical")
        .withColumns(output_columns)
    )
