"""Data quality audits of raw vendor data and its normalization.

`silver` may be the silver table or normalized bronze: duplicate rows for a lineage key count as one record
unless a function states otherwise. The matrix functions normalize each distinct raw value only once.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.config import DEFAULT_POLICY, EligibilityPolicy, FeedConfig
from rosterforge.functions.expressions import percentage
from rosterforge.operators.copies import (
    count_records,
    distinct_records,
    count_records_by_row_bucket,
)
from rosterforge.operators.rules import is_active
from rosterforge.operators.silver import (
    normalize,
    normalize_dates,
    normalize_relationships,
)
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.groups import top_per_group
from rosterforge.scale.joins import lookup_join, skewed_join
from rosterforge.schemas import (
    FILE,
    FILE_KEY,
    LINEAGE_KEY,
    OTHER_RELATIONSHIP,
    ROW,
    RUN,
    VENDOR,
)

# The normalized name that results when a loader stringifies two null name parts as "None".
_STRINGIFIED_NULL_NAME = "nonenone"
_NAME_TRACE_COLUMNS = ("first_name_raw", "first_name_norm")
_RELATIONSHIP_TRACE_COLUMNS = ("relationship_raw", "relationship_norm")
_TRACE_COLUMNS = (
    *_NAME_TRACE_COLUMNS,
    "dob_raw",
    "dob_norm",
    *_RELATIONSHIP_TRACE_COLUMNS,
)


def missing_field_profile(bronze: DataFrame) -> DataFrame:
    """Count rows per vendor, including duplicates, with a null or empty first name, date of birth or address."""
    missing_counts = (
        F.count_if(check).alias(name) for name, check in _missing_fields().items()
    )
    return bronze.groupBy(VENDOR).agg(F.count("*").alias("total"), *missing_counts)


def normalization_checks() -> dict[str, Column]:
    """Return the conditions counted by the scorecard, keyed by output column name."""
    return {
        "parsed_dobs": F.isnotnull("dob_norm"),
        "unknown_rels": F.col("relationship_norm") == OTHER_RELATIONSHIP,
        "failed_names": F.coalesce("first_name_norm", F.lit(_STRINGIFIED_NULL_NAME))
        == _STRINGIFIED_NULL_NAME,
    }


def with_dob_parse_rate(scorecard: DataFrame) -> DataFrame:
    """Add the percentage of records whose date of birth was parsed."""
    return scorecard.withColumn(
        "date_success_pct", percentage(F.col("parsed_dobs"), F.col("total"))
    )


def normalization_scorecard(
    silver: DataFrame, by: Sequence[str] = (VENDOR,)
) -> DataFrame:
    """Count parsed dates of birth, unknown relationships and first names that failed normalization."""
    checks = normalization_checks()
    flag_counts = count_records(silver.withColumns(checks), *by, *checks)
    agg_exprs = (
        F.sum(F.col(name).cast("long") * F.col("records")).alias(name)
        for name in checks
    )
    return with_dob_parse_rate(
        flag_counts.groupBy(*by).agg(F.sum("records").alias("total"), *agg_exprs)
    )


def trace_per_vendor(bronze: DataFrame, config: FeedConfig) -> DataFrame:
    """Return raw and normalized values for each vendor's first record. Only those records are normalized."""
    first_per_file = bronze.groupBy(*FILE_KEY).agg(F.min(ROW).alias(ROW))
    first_per_vendor = first_per_file.groupBy(VENDOR).agg(
        F.min(F.struct(*LINEAGE_KEY)).alias("first")
    )
    return _select_trace_columns(
        normalize(_first_records(bronze, first_per_vendor), config)
    )


def data_audit(
    bronze: DataFrame,
    config: FeedConfig,
    extraction_checks: DataFrame,
    silver: DataFrame | None = None,
) -> DataFrame:
    """Report missing raw fields, the scorecard, failed `extraction_checks` and one traced record per vendor.

    A single pass over bronze computes all counts and selects the record to trace. If the stored `silver`
    table is given, the scorecard and trace are computed from it instead.
    """
    normalized, missing_checks = (
        (normalize(bronze, config), _missing_fields())
        if silver is None
        else (silver, {})
    )
    checks = normalization_checks()
    buckets = count_records_by_row_bucket(
        normalized.withColumns(missing_checks | checks), *missing_checks, *checks
    )

    def sum_flags(count_column: str, flags: Iterable[str]) -> list[Column]:
        return [
            F.sum(F.col(flag).cast("long") * F.col(count_column)).alias(flag)
            for flag in flags
        ]

    vendor_stats = buckets.groupBy(VENDOR).agg(
        F.sum("stored_rows").alias("raw_total"),
        *sum_flags("stored_rows", missing_checks),
        F.sum("records").alias("total"),
        *sum_flags("records", checks),
        F.min(F.struct(*LINEAGE_KEY)).alias("first"),
    )
    vendor_stats = audit = materialize(
        with_dob_parse_rate(vendor_stats).withColumnRenamed("total", "silver_total")
    )
    if silver is None:
        traced = normalize(_first_records(bronze, vendor_stats), config)
    else:
        raw_stats = missing_field_profile(bronze).withColumnRenamed(
            "total", "raw_total"
        )
        audit = raw_stats.join(vendor_stats.drop("raw_total"), VENDOR, "left")
        traced = _first_records(silver, vendor_stats)
    failures = extraction_checks.groupBy(VENDOR).agg(
        F.count_if(~F.col("is_match")).alias("extraction_failures")
    )
    audit = audit.join(failures, VENDOR, "left").join(
        _select_trace_columns(traced), VENDOR, "left"
    )
    return audit.fillna({"extraction_failures": 0}).select(
        VENDOR,
        "raw_total",
        *_missing_fields(),
        *(
            "silver_total",
            "date_success_pct",
            "unknown_rels",
            "failed_names",
            "extraction_failures",
        ),
        *_TRACE_COLUMNS,
    )


def quality_trend(silver: DataFrame, max_drop_points: int = 5) -> DataFrame:
    """Compute success rates per vendor and run, alerting on run-over-run drops above `max_drop_points`."""
    total = F.col("total")
    success_counts = {
        "date_success_pct": F.col("parsed_dobs"),
        "known_rel_pct": total - F.col("unknown_rels"),
        "name_success_pct": total - F.col("failed_names"),
    }
    run_window = Window.partitionBy(VENDOR).orderBy(RUN)

    def exceeds_max_drop(success_count: Column) -> Column:
        # Cross-multiply as decimals so rounding cannot trigger an alert on a drop exactly at the threshold.
        curr_count = success_count.cast("decimal(16,0)")
        curr_total = total.cast("decimal(16,0)")
        prev_count = F.lag(curr_count).over(run_window)
        prev_total = F.lag(curr_total).over(run_window)
        return (
            prev_count * curr_total - curr_count * prev_total
        ) * 100 > curr_total * prev_total * max_drop_points

    return normalization_scorecard(silver, (VENDOR, RUN)).select(
        VENDOR,
        RUN,
        total,
        *(
            (success_count * 100 / total).alias(name)
            for name, success_count in success_counts.items()
        ),
        F.lag(RUN).over(run_window).alias("previous_run_id"),
        F.coalesce(
            reduce(or_, map(exceeds_max_drop, success_counts.values())), F.lit(False)
        ).alias("alert"),
    )


def sample_normalized(
    silver: DataFrame, vendor: str | None = None, sample_size: int = 3
) -> DataFrame:
    """Return the first records of each run, for one vendor or all, to spot-check names and relationships."""
    filtered = silver if vendor is None else silver.filter(F.col(VENDOR) == vendor)
    records = distinct_records(
        filtered, *_NAME_TRACE_COLUMNS, *_RELATIONSHIP_TRACE_COLUMNS
    )
    return top_per_group(records, [RUN, VENDOR], [FILE, ROW], sample_size).drop("rank")


def relationship_matrix(bronze: DataFrame, config: FeedConfig) -> DataFrame:
    """Return each vendor's distinct raw relationships with their normalized values and record counts."""
    matrix = normalize_relationships(_value_counts(bronze, "relationship_raw"), config)
    return matrix.select(
        VENDOR, "relationship_raw", "relationship_norm", "record_count"
    )


def status_matrix(
    bronze: DataFrame, policy: EligibilityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each vendor's distinct raw statuses with their `is_active` and `is_kept` flags and record counts."""
    matrix = _value_counts(bronze, "is_active_raw").withColumn(
        "is_active", is_active(policy)
    )
    is_kept = F.coalesce("is_active", F.lit(True)).alias("is_kept")
    return matrix.select(VENDOR, "is_active_raw", "is_active", is_kept, "record_count")


def dob_matrix(bronze: DataFrame, config: FeedConfig) -> DataFrame:
    """Return each vendor's distinct raw dates of birth with their parsed dates and record counts."""
    matrix = normalize_dates(_value_counts(bronze, "dob_raw"), config)
    return matrix.select(VENDOR, "dob_raw", "dob_norm", "record_count")


def unparsed_date_alerts(matrix: DataFrame) -> DataFrame:
    """Count unparsed `dob_matrix` values for each vendor that has any. Null counts as one value."""
    counts = matrix.groupBy(VENDOR).agg(
        F.count_if(F.isnull("dob_norm")).alias("unparsed_values")
    )
    return counts.filter(F.col("unparsed_values") > 0)


def dob_review_sample(matrix: DataFrame, sample_size: int = 3) -> DataFrame:
    """Return each vendor's most frequent parsed values and all unparsed values from a `dob_matrix`."""
    order_by = [F.desc("record_count"), "dob_raw"]
    most_frequent = top_per_group(
        matrix.filter(F.isnotnull("dob_norm")), [VENDOR], order_by, sample_size
    ).drop("rank")
    return most_frequent.unionByName(matrix.filter(F.isnull("dob_norm")))


def dob_review(matrix: DataFrame, sample_size: int = 3) -> DataFrame:
    """Return the review sample with the vendor's unparsed value count on each row."""
    matrix = materialize(matrix)
    sample = skewed_join(
        dob_review_sample(matrix, sample_size), unparsed_date_alerts(matrix), [VENDOR]
    )
    return sample.fillna({"unparsed_values": 0})


def _missing_fields() -> dict[str, Column]:
    fields = {
        "missing_names": "first_name_raw",
        "missing_dob": "dob_raw",
        "missing_address": "address_line1",
    }
    return {
        name: F.coalesce(column, F.lit("")) == "" for name, column in fields.items()
    }


def _first_records(df: DataFrame, first_per_vendor: DataFrame) -> DataFrame:
    return lookup_join(df, first_per_vendor.select("first.*"), LINEAGE_KEY, "left_semi")


def _select_trace_columns(silver: DataFrame) -> DataFrame:
    return silver.select(VENDOR, *_TRACE_COLUMNS).distinct()


def _value_counts(bronze: DataFrame, column: str) -> DataFrame:
    return count_records(bronze, VENDOR, column).withColumnRenamed(
        "records", "record_count"
    )
