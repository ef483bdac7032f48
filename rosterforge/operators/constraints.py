"""Validate constraints that the storage format cannot enforce: not-null, allowed values and key uniqueness."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.errors import IntegrityError
from rosterforge.operators.copies import count_records
from rosterforge.schemas import LINEAGE_KEY, MEMBER, PLAN_TYPES, RELATIONSHIPS


@dataclass(frozen=True)
class Constraints:
    """Constraints for one layer. `unique_lineage` requires lineage keys to be unique."""

    layer: str
    required: Sequence[str] = ()
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    unique_lineage: bool = False


BRONZE_CONSTRAINTS = Constraints(
    "bronze",
    required=(*LINEAGE_KEY, "ingested_at", "record_hash_raw", "plan_type", "provider"),
    allowed={"plan_type": PLAN_TYPES},
    unique_lineage=True,
)
PAYLOAD_CONSTRAINTS = Constraints(
    "payload",
    required=(*LINEAGE_KEY, "ingested_at", "raw_payload_json"),
    unique_lineage=True,
)
# Silver does not reject rows; these constraints reflect what the unified table requires downstream.
SILVER_CONSTRAINTS = Constraints(
    "silver",
    required=("first_name_norm", "last_name_norm", "dob_norm"),
    allowed={"relationship_norm": RELATIONSHIPS},
)
UNIFIED_CONSTRAINTS = Constraints(
    "unified",
    required=(MEMBER, "family_id", "relationship", "first_name", "last_name", "dob"),
    allowed={"relationship": RELATIONSHIPS},
)


def check_constraints(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return one row per constraint with its violation count. All columns are checked in a single pass."""
    violations = {
        ("not_null", name): F.count_if(F.isnull(name)) for name in constraints.required
    }
    for name, values in constraints.allowed.items():
        violations["enum", name] = F.count_if(~F.col(name).isin(*values))
    results = (
        F.struct(F.lit(rule), F.lit(name), F.count("*"), count)
        for (rule, name), count in violations.items()
    )
    report = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    if constraints.unique_lineage:
        duplicate_count = F.col("stored_rows") - F.col("records")
        unique_check = count_records(df).select(
            F.lit("unique"), F.lit("lineage_key"), "stored_rows", duplicate_count
        )
        report = report.union(unique_check)
    renamed = report.toDF("rule", "column_name", "rows_checked", "violations")
    return renamed.select(F.lit(constraints.layer).alias("layer"), "*")


def enforce_constraints(df: DataFrame, constraints: Constraints) -> None:
    """Raise `IntegrityError` if any constraint is violated."""
    failed_checks = (
        check_constraints(df, constraints).filter(F.col("violations") > 0).collect()
    )
    if failed_checks:
        details = ", ".join(
            f"{row.rule} on {row.column_name} ({row.violations} rows)"
            for row in failed_checks
        )
        raise IntegrityError(f"The {constraints.layer} table violates {details}")
