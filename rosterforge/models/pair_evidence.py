"""Compute per-field agreement levels for record pairs in the review queue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterforge.config import FeedConfig
from rosterforge.functions.text import comparable_name
from rosterforge.models.classifier import first_matching_level
from rosterforge.operators.copies import distinct_records
from rosterforge.operators.identity import IDENTITY_INPUTS
from rosterforge.operators.silver import normalize_dates, normalize_relationships
from rosterforge.scale.joins import skewed_join
from rosterforge.schemas import LINEAGE_KEY, OTHER_RELATIONSHIP, RUN, VENDOR

# Agreement levels for each field, ordered from exact match to mismatch.
AGREEMENT_LEVELS = {
    "first_name": ("same", "close", "partial", "different"),
    "last_name": ("same", "close", "partial", "different"),
    "dob": ("same", "close", "different"),
    "address": ("same", "close", "same_zip", "different"),
    "relationship": ("same", "different"),
    "identifier": ("same", "different"),
}

_SIDES = ("left", "right")
_COMPARISON_COLUMNS = (
    *IDENTITY_INPUTS,
    "relationship_raw",
    "address_line1",
    "zip",
    "person_id_raw",
    "ssn_hash_raw",
)
_RECORD_REF_SCHEMA = (
    "struct<side:string,run:string,vendor:string,file:string,row:bigint>"
)


def compare_pairs(
    reviews: DataFrame, bronze: DataFrame, config: FeedConfig
) -> DataFrame:
    """Return `review_id`, `same_person` and the `AGREEMENT_LEVELS` for each queued pair whose records exist.

    A level is null if either record is missing the field. All comparisons are symmetric.
    """
    record_refs = (
        F.struct(
            F.lit(side), RUN, f"{side}_vendor", f"{side}_file", f"{side}_row"
        ).cast(_RECORD_REF_SCHEMA)
        for side in _SIDES
    )
    record_keys = reviews.select(
        "review_id",
        "same_person",
        F.inline(F.array(*record_refs)).alias("side", *LINEAGE_KEY),
    )
    records = skewed_join(
        record_keys,
        distinct_records(bronze, *_COMPARISON_COLUMNS),
        LINEAGE_KEY,
        "inner",
    )
    records = normalize_relationships(normalize_dates(records, config), config)
    side_aggs = (
        F.max(F.when(F.col("side") == side, F.col("record"))).alias(side)
        for side in _SIDES
    )
    pairs = (
        records.withColumn("record", _comparable_record())
        .groupBy("review_id", "same_person")
        .agg(*side_aggs)
    )
    return (
        pairs.dropna(subset=list(_SIDES))
        .withColumns(_field_agreement_levels())
        .drop(*_SIDES)
    )


def with_match_prediction(pairs: DataFrame, probability: Column) -> DataFrame:
    """Add a model's `match_probability` and an `is_match` flag for probabilities of at least 0.5."""
    scored = pairs.withColumn("match_probability", probability)
    return scored.withColumn("is_match", F.col("match_probability") >= 0.5)


def _comparable_record() -> Column:
    def normalize_text(column: str) -> Column:
        return F.nullif(comparable_name(column), F.lit(""))

    def clean_identifier(column: str) -> Column:
        # Null out placeholders such as all zeros or a word, which contain no nonzero digit.
        return F.when(F.col(column).rlike("[1-9]"), F.col(column))

    return F.struct(
        normalize_text("first_name_raw").alias("first"),
        normalize_text("last_name_raw").alias("last"),
        F.col("dob_norm").alias("dob"),
        normalize_text("address_line1").alias("street"),
        F.regexp_substr("zip", F.lit("[1-9][0-9]*")).alias("zip"),
        F.nullif("relationship_norm", F.lit(OTHER_RELATIONSHIP)).alias("relationship"),
        F.col(VENDOR).alias("vendor"),
        clean_identifier("person_id_raw").alias("person_id"),
        clean_identifier("ssn_hash_raw").alias("ssn_hash"),
    )


def _field_agreement_levels() -> dict[str, Column]:
    day_month_swapped = F.regexp_replace(
        F.col("left.dob").cast("string"), r"-(\d\d)-(\d\d)", "-$2-$1"
    )
    is_dob_typo = _is_within_edit_distance("dob", 1) | (
        day_month_swapped == F.col("right.dob").cast("string")
    )
    is_same_id = F.coalesce(
        _is_exact_match("ssn_hash"),
        F.when(_is_exact_match("vendor"), _is_exact_match("person_id")),
    )
    return {
        "first_name": _name_agreement_level("first"),
        "last_name": _name_agreement_level("last"),
        "dob": _agreement_level(_is_exact_match("dob"), close=is_dob_typo),
        "address": _agreement_level(
            _is_exact_match("street"),
            close=_is_within_edit_distance("street", 4),
            same_zip=_is_exact_match("zip"),
        ),
        "relationship": _agreement_level(_is_exact_match("relationship")),
        "identifier": _agreement_level(is_same_id),
    }


def _name_agreement_level(field: str) -> Column:
    left, right = F.col("left"), F.col("right")
    is_swapped = (left["first"] == right["last"]) & (left["last"] == right["first"])
    is_prefix = left[field].startswith(right[field]) | right[field].startswith(
        left[field]
    )
    return _agreement_level(
        _is_exact_match(field),
        close=_is_within_edit_distance(field, 1) | is_swapped,
        partial=is_prefix | _is_within_edit_distance(field, 2),
    )


def _agreement_level(is_same: Column, **intermediate_levels: Column) -> Column:
    return first_matching_level(
        {"same": is_same, **intermediate_levels, "different": ~is_same}
    )


def _is_exact_match(field: str) -> Column:
    return F.col("left")[field] == F.col("right")[field]


def _is_within_edit_distance(field: str, max_distance: int) -> Column:
    return (
        F.levenshtein(
            F.col("left")[field].cast("string"),
            F.col("right")[field].cast("string"),
            max_distance,
        )
        >= 0
    )
