"""Eligibility rules, one per function. `eligibility.judge_records` applies them all in order.

Rules do not drop rejected records; they write the rejection reason to `outcome`. Each rule applies only to
records that have not been rejected yet, whose outcome is still null.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.config import EligibilityPolicy, FeedConfig
from rosterforge.functions.text import as_code, is_blank
from rosterforge.operators.copies import distinct_records
from rosterforge.operators.silver import normalize_dates, normalize_relationships
from rosterforge.schemas import (
    LINEAGE_KEY,
    MEMBER,
    POSITION_COLUMNS,
    RELATIONSHIPS,
    RUN,
)

DUPLICATE_RECORD = "DUPLICATE_RECORD"
MISSING_REQUIRED = "MISSING_REQUIRED"
INVALID_DOB = "INVALID_DOB"
UNKNOWN_RELATIONSHIP = "UNKNOWN_RELATIONSHIP"
INACTIVE = "INACTIVE"
UNDER_18 = "UNDER_18"
PLAN_CONFLICT = "PLAN_CONFLICT"
NO_MEDICAL = "NO_MEDICAL"
ACCEPTED = "ACCEPTED"

REQUIRED_FIELDS = (
    "first_name_raw",
    "last_name_raw",
    "dob_raw",
    "relationship_raw",
    "subscriber_id_raw",
)

# Every rule that compares records includes this column in its window partition key, so all of them can
# share a single shuffle.
PEER_GROUP = "peer_group"
MEMBER_RUN_KEY = (PEER_GROUP, MEMBER, RUN)


def check_required_fields(records: DataFrame) -> DataFrame:
    """Reject records with a missing or invalid required field."""
    missing_reason = F.when(
        reduce(or_, map(is_blank, REQUIRED_FIELDS)), MISSING_REQUIRED
    )
    return _reject(records, missing_reason, *_invalid_value_reasons().values())


def filter_active(records: DataFrame, policy: EligibilityPolicy) -> DataFrame:
    """Add `is_active` (null if the status is unknown) and reject records where it is false."""
    return _reject(
        records.withColumn("is_active", is_active(policy)),
        F.when(~F.col("is_active"), INACTIVE),
    )


def filter_adults(records: DataFrame, policy: EligibilityPolicy) -> DataFrame:
    """Reject records of people who are below the minimum age on the as-of date."""
    dob_cutoff = F.add_months(F.lit(policy.as_of), -12 * policy.min_age)
    return _reject(records, F.when(F.col("dob_norm") > dob_cutoff, UNDER_18))


def reject_duplicates(records: DataFrame) -> DataFrame:
    """Reject records with the same `content` as an earlier record in the same peer group and run.

    Duplicate rows for a lineage key tie in the window ordering and are deduplicated to a single row.
    """
    content_window = Window.partitionBy(PEER_GROUP, "content", RUN).orderBy(
        *POSITION_COLUMNS
    )
    rank_columns = {
        "rank": F.rank().over(content_window),
        "row_no": F.row_number().over(content_window),
    }
    deduplicated = records.withColumns(rank_columns).filter(
        F.col("row_no") == F.col("rank")
    )
    return _reject(deduplicated, F.when(F.col("rank") > 1, DUPLICATE_RECORD)).drop(
        *rank_columns
    )


def resolve_plan_conflicts(records: DataFrame) -> DataFrame:
    """Reject all but the first non-rejected record for each member, run and plan type."""
    plan_window = Window.partitionBy(*MEMBER_RUN_KEY, "plan_type").orderBy(
        "outcome", *POSITION_COLUMNS
    )
    return _reject(records, F.when(F.row_number().over(plan_window) > 1, PLAN_CONFLICT))


def require_medical(records: DataFrame) -> DataFrame:
    """Reject a member's records unless the member has a non-rejected medical record in the same run."""
    is_valid_medical = F.isnull("outcome") & (F.col("plan_type") == "medical")
    has_medical = F.bool_or(is_valid_medical).over(Window.partitionBy(*MEMBER_RUN_KEY))
    return _reject(records, F.when(~has_medical, NO_MEDICAL))


def is_active(policy: EligibilityPolicy) -> Column:
    """Map `is_active_raw` to a boolean, or null if the policy does not recognize the status."""
    status = as_code("is_active_raw")
    return F.when(status.isin(*policy.active_words), True).when(
        status.isin(*policy.inactive_words), False
    )


def required_field_problems(bronze: DataFrame, config: FeedConfig) -> DataFrame:
    """Return one row per record and missing or invalid required field, so vendors can fix them all at once."""
    invalid_reasons = _invalid_value_reasons()
    checks = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(is_blank(name), MISSING_REQUIRED)
            .otherwise(invalid_reasons.get(name))
            .alias("problem"),
            F.col(name).alias("raw_value"),
        )
        for name in REQUIRED_FIELDS
    )
    normalized = normalize_relationships(normalize_dates(bronze, config), config)
    problems = normalized.select(*LINEAGE_KEY, F.inline(F.array(*checks))).filter(
        F.isnotnull("problem")
    )
    return distinct_records(problems, "column_name", "problem", "raw_value")


def _invalid_value_reasons() -> dict[str, Column]:
    return {
        "dob_raw": F.when(F.isnull("dob_norm"), INVALID_DOB),
        "relationship_raw": F.when(
            ~F.col("relationship_norm").isin(*RELATIONSHIPS), UNKNOWN_RELATIONSHIP
        ),
    }


def _reject(records: DataFrame, *reasons: Column) -> DataFrame:
    """Set `outcome` to the first non-null reason for records that have no outcome yet."""
    existing_outcome = ["outcome"] if "outcome" in records.columns else []
    return records.withColumn("outcome", F.coalesce(*existing_outcome, *reasons))
