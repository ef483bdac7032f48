"""Rank loaded files by how far they deviate from their vendor's baseline."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterforge.config import DEFAULT_POLICY, EligibilityPolicy, FeedConfig
from rosterforge.functions.dates import age_in_years
from rosterforge.functions.expressions import total
from rosterforge.functions.text import is_blank
from rosterforge.operators.copies import count_records
from rosterforge.operators.manifest import SUCCESS
from rosterforge.operators.rules import REQUIRED_FIELDS, is_active
from rosterforge.operators.silver import normalize
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.groups import first_per_group
from rosterforge.scale.joins import lookup_join, skewed_join
from rosterforge.scale.numbering import add_group_row_numbers
from rosterforge.schemas import FILE, FILE_KEY, OTHER_RELATIONSHIP, RUN, VENDOR

_MAX_PLAUSIBLE_AGE = 110
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor on the baseline rate, so one bad record cannot flag a file for an indicator the vendor never triggers.
_MIN_BASELINE_RATE = 0.03


def detect_anomalous_files(profiles: DataFrame, min_score: float = 5.0) -> DataFrame:
    """Return one row per file from `profile_files`, with its top-scoring indicator and rank within its vendor.

    `score` is the number of standard deviations by which the file's `rate` exceeds the vendor's median. The
    standard deviation combines the variation between the vendor's files, estimated from the interquartile range
    to be robust to outliers, with the sampling error for a file of that size.
    """
    profiles = materialize(profiles)
    quartiles = F.percentile_approx("rate", [0.25, 0.5, 0.75])
    baselines = profiles.groupBy(VENDOR, "symptom").agg(
        quartiles[1].alias("usual_rate"),
        ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("spread"),
    )
    expected_rate = F.least(
        F.greatest("usual_rate", F.lit(_MIN_BASELINE_RATE)),
        F.lit(1 - _MIN_BASELINE_RATE),
    )
    stddev = F.sqrt(
        F.col("spread") ** 2 + expected_rate * (1 - expected_rate) / F.col("records")
    )
    score = F.round((F.col("rate") - F.col("usual_rate")) / stddev, 3).alias("score")
    top_indicator = F.max(F.struct(score, "symptom", "rate", "usual_rate")).alias(
        "worst"
    )
    files = (
        lookup_join(profiles, baselines, [VENDOR, "symptom"])
        .groupBy(*FILE_KEY, "records")
        .agg(top_indicator)
    )
    ranked = add_group_row_numbers(
        files.withColumn("order", -F.col("worst.score")), [VENDOR], ["order", RUN, FILE]
    )
    return ranked.select(
        *FILE_KEY,
        "records",
        "worst.*",
        F.col("row_no").alias("vendor_rank"),
        (F.col("worst.score") >= min_score).alias("is_anomalous"),
    )


def profile_files(
    bronze: DataFrame,
    manifest_entries: DataFrame,
    config: FeedConfig,
    policy: EligibilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per loaded file and anomaly indicator (`symptom`), with its `rate` and the file's `records`."""
    record_indicators = _record_anomaly_indicators(policy)
    profile_cols = (
        "person_id_raw",
        "first_name_norm",
        "last_name_norm",
        "dob_norm",
        *record_indicators,
    )
    # Aggregate a file's records with identical profile columns, such as placeholders, into one row with a count.
    flagged = normalize(bronze, config).withColumns(record_indicators)
    records = materialize(count_records(flagged, *FILE_KEY, *profile_cols))
    records = _flag_swapped_names(_flag_dob_mismatches(records), records)
    indicators = [*record_indicators, "shifted_dobs_or_ids", "exchanged_names"]
    files = records.groupBy(*FILE_KEY).agg(
        total("records"), *map(_indicator_rate, indicators)
    )

    is_success = F.col("status").eqNullSafe(SUCCESS)
    row_count_gap = F.abs(F.col("row_count_read") - F.col("records")) / F.greatest(
        "row_count_read", "records"
    )
    manifest_indicators = {
        "row_count_gap": F.when(is_success, row_count_gap).otherwise(0.0),
        "not_cleared": (~is_success).cast("double"),
    }
    manifest = manifest_entries.select(*FILE_KEY, "row_count_read", "status")
    profiles = files.join(manifest, list(FILE_KEY), "left").withColumns(
        manifest_indicators
    )
    return profiles.unpivot(
        [*FILE_KEY, "records"], [*indicators, *manifest_indicators], "symptom", "rate"
    )


def _indicator_rate(sign: str) -> Column:
    return (
        F.sum(F.when(F.col(sign), F.col("records")).otherwise(0)) / F.sum("records")
    ).alias(sign)


def _record_anomaly_indicators(policy: EligibilityPolicy) -> dict[str, Column]:
    return {
        "missing_required": reduce(or_, map(is_blank, REQUIRED_FIELDS)),
        "missing_address": is_blank("address_line1"),
        "unparsed_dobs": F.isnull("dob_norm"),
        "implausible_ages": ~age_in_years("dob_norm", policy.as_of).between(
            0, _MAX_PLAUSIBLE_AGE
        ),
        "unknown_relationships": F.col("relationship_norm") == OTHER_RELATIONSHIP,
        "not_active": ~is_active(policy).eqNullSafe(True),
    }


def _flag_dob_mismatches(records: DataFrame) -> DataFrame:
    """Flag records whose birth date differs from the most frequent one for their person id across all runs."""
    person_key = ("person_id_raw", VENDOR)
    valid_records = records.filter(~is_blank("person_id_raw") & F.isnotnull("dob_norm"))
    dob_counts = valid_records.groupBy(
        *person_key, F.col("dob_norm").alias("usual_dob")
    ).agg(total("records"))
    modal_dobs = first_per_group(
        dob_counts, person_key, [F.desc("records"), "usual_dob"]
    ).drop("records")
    is_mismatch = F.col("dob_norm") != F.col("usual_dob")
    return skewed_join(records, modal_dobs, person_key).withColumn(
        "shifted_dobs_or_ids", is_mismatch
    )


def _flag_swapped_names(records: DataFrame, all_records: DataFrame) -> DataFrame:
    """Flag records whose first name usually appears as a last name and whose last name as a first name."""
    exploded_names = F.posexplode(F.array("last_name_norm", "first_name_norm")).alias(
        "is_first", "name"
    )
    first_name_margin = F.sum((2 * F.col("is_first") - 1) * F.col("records"))
    margins = (
        all_records.select(exploded_names, "records")
        .groupBy("name")
        .agg(first_name_margin)
    )
    for name in ("first_name", "last_name"):
        records = skewed_join(
            records, margins.toDF(f"{name}_norm", f"{name}_lead"), [f"{name}_norm"]
        )
    is_swapped = (F.col("first_name_lead") < 0) & (F.col("last_name_lead") > 0)
    return records.withColumn("exchanged_names", is_swapped)
