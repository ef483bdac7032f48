"""Feed configuration changes inferred from the data and suggested for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.config import FeedConfig
from rosterforge.functions.text import as_code
from rosterforge.operators.identity import IDENTITY_INPUTS, resolve_and_filter_members
from rosterforge.operators.silver import normalize_relationships
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.joins import skewed_join
from rosterforge.schemas import FILE, MEMBER, OTHER_RELATIONSHIP, RELATIONSHIPS, VENDOR


def suggest_relationship_codes(bronze: DataFrame, config: FeedConfig) -> DataFrame:
    """Suggest a relationship for each unmapped vendor code, based on the same members' mapped records.

    `members` counts the members with the code. `relationship` is the most common one among those members in
    their other records, or null on a tie. `agreeing_members` counts the members with the most common one.
    """
    distinct_inputs = bronze.select(*IDENTITY_INPUTS, "relationship_raw").distinct()
    df = normalize_relationships(
        resolve_and_filter_members(distinct_inputs, config), config
    )
    relationship = F.col("relationship_norm")
    df = materialize(
        df.select(
            MEMBER, VENDOR, as_code("relationship_raw").alias("code"), relationship
        )
    )
    mapped = df.groupBy(MEMBER).agg(
        *(F.bool_or(relationship == name).alias(name) for name in RELATIONSHIPS)
    )
    unmapped = df.filter(
        (relationship == OTHER_RELATIONSHIP) & (F.col("code") != "")
    ).distinct()

    votes = F.array(*map(F.count_if, RELATIONSHIPS)).alias("votes")
    joined = skewed_join(unmapped, mapped, [MEMBER])
    votes_by_code = joined.groupBy(VENDOR, "code").agg(
        F.count("*").alias("members"), votes
    )
    sorted_votes = F.sort_array("votes", asc=False)
    top_relationship = F.lit(list(RELATIONSHIPS))[
        F.array_position("votes", sorted_votes[0]) - 1
    ]
    return votes_by_code.select(
        VENDOR,
        "code",
        "members",
        F.when(sorted_votes[0] > sorted_votes[1], top_relationship).alias(
            "relationship"
        ),
        sorted_votes[0].alias("agreeing_members"),
    )


def suggest_renamed_fields(drift: DataFrame) -> DataFrame:
    """Detect likely renames of mapped fields from the output of `drift.schema_drift`.

    A new field qualifies if every file from the vendor that adds it also drops the mapped field. `files`
    counts those files, and `filled_records` counts the values that mapping the new field would recover.
    """
    drift = materialize(drift)
    added = drift.filter(F.col("drift") == "added").withColumnRenamed(
        "field_name", "new_field"
    )
    # A file can drop no more mapped fields than bronze has columns, which bounds the join's fan-out.
    dropped = drift.filter("is_mapped").select(
        FILE, F.col("field_name").alias("mapped_field")
    )
    aggs = (
        F.count("*").alias("files"),
        F.sum("filled_records").alias("filled_records"),
    )
    candidates = (
        added.join(dropped, FILE)
        .groupBy(VENDOR, "mapped_field", "new_field")
        .agg(*aggs)
    )
    totals = added.groupBy(VENDOR, "new_field").agg(*aggs)
    return candidates.join(totals, [VENDOR, "new_field", "files"], "left_semi").select(
        *candidates.columns
    )
