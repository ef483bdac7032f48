"""Approximate aggregations using fixed-size sketches that are built per task and merged losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.config import DEFAULT_POLICY, EligibilityPolicy, FeedConfig
from rosterforge.operators.copies import distinct_records
from rosterforge.operators.identity import identity_text, resolve_members
from rosterforge.operators.silver import normalize_dates, normalize_relationships
from rosterforge.schemas import RUN, VENDOR

# Columns where vendors often send placeholders for missing values.
PLACEHOLDER_COLUMNS = (
    "group_id_raw",
    "subscriber_id_raw",
    "person_id_raw",
    "ssn_hash_raw",
    "dob_raw",
    "zip",
)

# 2^15 registers: 16 KB per sketch and a standard error of 0.6%.
_LOG2_REGISTERS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def member_sketches(bronze: DataFrame, config: FeedConfig) -> DataFrame:
    """Build one HyperLogLog `sketch` for each run and vendor that has members."""
    sketch = F.hll_sketch_agg(identity_text(), _LOG2_REGISTERS).alias("sketch")
    sketches = resolve_members(bronze, config).groupBy(RUN, VENDOR).agg(sketch)
    return sketches.filter(F.hll_sketch_estimate("sketch") > 0)


def distinct_member_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per run and vendor from sketches. A null run or vendor marks a total."""
    return sketches.cube(RUN, VENDOR).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("members")
    )


def vendor_overlap_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate the member union and intersection (by inclusion-exclusion) for each vendor pair in a run.

    Joins only the sketches, one per run and vendor, and never member-level rows.
    """
    left, right = (
        sketches.select(
            RUN, F.col(VENDOR).alias(f"{side}_vendor"), F.col("sketch").alias(side)
        )
        for side in ("left", "right")
    )
    pairs = left.join(right, RUN).filter(F.col("left_vendor") < F.col("right_vendor"))
    union_size = F.hll_sketch_estimate(F.hll_union("left", "right"))
    intersection_size = (
        F.hll_sketch_estimate("left") + F.hll_sketch_estimate("right") - union_size
    )
    return pairs.select(
        RUN,
        "left_vendor",
        "right_vendor",
        union_size.alias("either_members"),
        F.greatest(F.least(intersection_size, union_size), F.lit(0)).alias(
            "shared_members"
        ),
    )


def age_quantiles(
    bronze: DataFrame,
    config: FeedConfig,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    policy: EligibilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate age percentiles in days per vendor and relationship, with at most 0.01% rank error."""
    records = distinct_records(bronze, "dob_raw", "relationship_raw")
    records = normalize_relationships(normalize_dates(records, config), config)
    with_age = records.withColumn("age", F.datediff(F.lit(policy.as_of), "dob_norm"))
    age_stats = with_age.groupBy(VENDOR, "relationship_norm").agg(
        F.count("age").alias("records"),
        F.percentile_approx(
            "age", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
        ).alias("ages"),
    )
    quantile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "ages")).alias(
        "percent", "age_days"
    )
    return age_stats.select("*", quantile).select(
        VENDOR, "relationship_norm", "percent", "records", "age_days"
    )


def frequent_values(
    bronze: DataFrame,
    columns: Sequence[str] = PLACEHOLDER_COLUMNS,
    min_share: float = 0.003,
) -> DataFrame:
    """Find the values in each column that occur in roughly `min_share` or more of a vendor's stored rows.

    A frequent-items sketch with 30 / `min_share` counters keeps the error below `min_share` / 8.
    """
    k = F.lit(int(1 / min_share) + 2)
    max_tracked = F.lit(int(30 / min_share))
    top_k_aggs = (
        F.call_function("approx_top_k", name, k, max_tracked).alias(name)
        for name in columns
    )
    by_vendor = bronze.groupBy(VENDOR).agg(
        F.count("*").alias("vendor_rows"), *top_k_aggs
    )
    by_column = by_vendor.unpivot(
        [VENDOR, "vendor_rows"], list(columns), "column_name", "top"
    )
    value_and_count = F.inline("top").alias("raw_value", "estimated_rows")
    value_counts = by_column.select(
        VENDOR, "column_name", value_and_count, "vendor_rows"
    )
    is_frequent = F.col("estimated_rows") >= F.col("vendor_rows") * min_share
    return value_counts.filter(F.isnotnull("raw_value") & is_frequent)
