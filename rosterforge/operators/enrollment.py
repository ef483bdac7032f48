"""Enrollment reports by plan, employer and family."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.config import DEFAULT_POLICY, EligibilityPolicy
from rosterforge.functions.dates import age_in_years
from rosterforge.functions.text import normalize_name
from rosterforge.operators.rules import MEMBER_RUN_KEY
from rosterforge.scale.numbering import add_group_row_numbers
from rosterforge.schemas import (
    ADDRESS_COLUMNS,
    MEMBER,
    PLAN_COLUMNS,
    RELATIONSHIPS,
    ROSTER,
    RUN,
    VENDOR,
)


def enrollment_rollup(accepted: DataFrame) -> DataFrame:
    """Count coverages, members and employees by plan type, provider, plan and tier, with subtotals at each level.

    No distinct count is needed: each member has one record within a plan type, and totals across plan types
    count only their medical record.
    """
    levels = ("plan_type", *PLAN_COLUMNS)
    is_employee = F.col("relationship_norm") == "employee"
    is_medical = F.col("plan_type") == "medical"
    ever_employee = F.bool_or(is_employee).over(Window.partitionBy(*MEMBER_RUN_KEY))
    flagged = accepted.withColumn("ever_employee", ever_employee)
    plan_counts = flagged.groupBy(RUN, *levels).agg(
        F.count("*").alias("records"),
        F.count_if(is_employee).alias("employee_records"),
        F.count_if(is_medical).alias("people"),
        F.count_if(is_medical & F.col("ever_employee")).alias("employee_people"),
    )

    def count_members(run_total_column: str, plan_type_column: str) -> Column:
        is_run_total = F.grouping("plan_type") == 1
        return F.when(is_run_total, F.sum(run_total_column)).otherwise(
            F.sum(plan_type_column)
        )

    grouping_sets = [[RUN, *levels[:depth]] for depth in range(len(levels) + 1)]
    rollup = plan_counts.groupingSets(grouping_sets, RUN, *levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("records").alias("coverages"),
        count_members("people", "records").alias("members"),
        count_members("employee_people", "employee_records").alias("employees"),
    )
    return rollup.select(RUN, "depth", *levels, "coverages", "members", "employees")


def employer_census(
    members: DataFrame, policy: EligibilityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize family composition, dental and vision enrollment, and median age per run and employer.

    `members` is the unified table with an `employer` column. The exact median stores only one count per age.
    """
    return members.groupBy(RUN, "employer").agg(
        F.count("*").alias("members"),
        *(
            F.count_if(_has_relationship(relationship)).alias(f"{relationship}s")
            for relationship in RELATIONSHIPS
        ),
        F.count_distinct("family_id").alias("families"),
        F.count("dental_provider").alias("with_dental"),
        F.count("vision_provider").alias("with_vision"),
        F.median(age_in_years("dob", policy.as_of)).alias("median_age"),
    )


def employer_rosters(members: DataFrame) -> DataFrame:
    """Number each employer's members by family: employee, spouse, then dependents from oldest to youngest."""
    relationship_rank = F.array_position(
        F.lit(list(RELATIONSHIPS)), F.col("relationship")
    ).alias("place")
    renames = {
        "row_no": "line_no",
        "section_no": "family_no",
        "group_rows": "roster_size",
    }
    passthrough_columns = (
        name for name in ROSTER.names if name not in renames.values()
    )
    rosters = members.filter(F.isnotnull("employer")).select(
        *passthrough_columns, relationship_rank
    )
    numbered = add_group_row_numbers(
        rosters, ["employer", RUN], ["family_id", "place", "dob", MEMBER]
    )
    return numbered.withColumnsRenamed(renames).select(*ROSTER.names)


def family_problems(unified: DataFrame) -> DataFrame:
    """Validate family composition and return one row per run, family and failed check."""
    families = unified.groupBy(RUN, "family_id").agg(
        F.count("*").alias("members"),
        F.count_if(_has_relationship("employee")).alias("employees"),
        F.count_if(_has_relationship("spouse")).alias("spouses"),
        F.min(F.when(_has_relationship("employee"), F.col("dob"))).alias(
            "oldest_employee"
        ),
        F.min(F.when(_has_relationship("dependent"), F.col("dob"))).alias(
            "oldest_dependent"
        ),
    )
    checks = {
        "no_employee": F.col("employees") == 0,
        "many_employees": F.col("employees") > 1,
        "many_spouses": F.col("spouses") > 1,
        "dependent_not_younger": F.col("oldest_dependent") <= F.col("oldest_employee"),
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    problem = F.explode(problems).alias("problem")
    return families.select(RUN, "family_id", problem, "members", "employees", "spouses")


def cross_vendor_conflicts(accepted: DataFrame) -> DataFrame:
    """Find relationship and address mismatches between a member's medical record and their other plans."""
    compare_columns = ("relationship_norm", *ADDRESS_COLUMNS)
    is_medical = F.col("plan_type") == "medical"
    medical = F.max(F.when(is_medical, F.struct(VENDOR, *compare_columns))).over(
        Window.partitionBy(*MEMBER_RUN_KEY)
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("medical")[VENDOR].alias("medical_vendor"),
            F.col("medical")[name].alias("medical_value"),
            F.col(VENDOR).alias("other_vendor"),
            F.col(name).alias("other_value"),
        )
        for name in compare_columns
    )
    non_medical = accepted.withColumn("medical", medical).filter(~is_medical)
    pairs = non_medical.select(
        RUN, MEMBER, "plan_type", F.inline(F.array(*comparisons))
    )

    def normalize_value(column: str) -> Column:
        normalized = normalize_name(column)
        # Some vendors send ZIP+4 codes, so compare only the first five digits.
        comparison_value = F.when(
            F.col("column_name") == "zip", normalized.substr(1, 5)
        ).otherwise(normalized)
        return F.nullif(comparison_value, F.lit(""))

    # Most raw values already match, so short-circuit to skip normalizing them.
    is_mismatch = normalize_value("medical_value") != normalize_value("other_value")
    return pairs.filter(
        F.when(F.col("medical_value") != F.col("other_value"), is_mismatch)
    )


def _has_relationship(relationship: str) -> Column:
    return F.col("relationship") == relationship
