"""Impute unknown relationship codes from each member's age and position in the family."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.config import DEFAULT_POLICY, EligibilityPolicy, FeedConfig
from rosterforge.functions.dates import age_in_years
from rosterforge.functions.text import is_blank, strip
from rosterforge.models.classifier import (
    Classifier,
    first_matching_level,
    recall_by_class,
)
from rosterforge.operators.copies import distinct_records
from rosterforge.operators.silver import normalize_dates, normalize_relationships
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.groups import (
    split_hot_groups,
    repartition_by_row_count,
    top_per_group,
)
from rosterforge.scale.joins import lookup_join, union_by_name
from rosterforge.schemas import FILE_KEY, LINEAGE_KEY, RELATIONSHIPS, ROW
from rosterforge.sinks.formats import save_table

_FAMILY_KEY = ("subscriber_id_raw", *FILE_KEY)

# Exclusive upper bounds of the buckets for each numeric feature.
_BUCKET_BOUNDS = {
    "age": (0, 18, 22, 27, 35, 100),
    "dependent_seq": (1, 2),
    "last_id_digit": (1, 2),
    "place_in_family": (1, 2),
    "years_below_head": (8, 17),
    # The last bucket captures placeholder ids, which are not real families.
    "family_size": (2, 3, 20),
}
_LEVELS = {
    name: [*(f"below_{bound}" for bound in bounds), "more"]
    for name, bounds in _BUCKET_BOUNDS.items()
}
RELATIONSHIP_CLASSIFIER = Classifier(_LEVELS, classes=RELATIONSHIPS)


def impute_relationships(
    bronze: DataFrame,
    config: FeedConfig,
    output_dir: str,
    policy: EligibilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict a relationship for every record, with the model's confidence.

    Writes the model to `output_dir/model` and its recall on held-out families to `output_dir/quality`.
    """
    records = materialize(build_family_features(bronze, config, policy))
    train_df = records.filter(F.col("split") == "train")
    RELATIONSHIP_CLASSIFIER.train(train_df, "relationship_norm", f"{output_dir}/model")
    confidence = F.array_max("probabilities")
    predicted_class = F.lit(list(RELATIONSHIPS))[
        F.array_position("probabilities", confidence) - 1
    ]
    predictions = RELATIONSHIP_CLASSIFIER.predict(
        records, f"{output_dir}/model"
    ).select(
        *LINEAGE_KEY,
        "split",
        "relationship_norm",
        predicted_class.alias("predicted_relationship"),
        confidence.alias("confidence"),
    )
    test_df = predictions.filter(F.col("split") == "test")
    metrics = recall_by_class(test_df, "relationship_norm", "predicted_relationship")
    save_table(metrics, f"{output_dir}/quality", "json")
    return predictions


def build_family_features(
    bronze: DataFrame, config: FeedConfig, policy: EligibilityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each record's `split`, label and features. No feature is derived from a relationship code."""
    columns = (
        "subscriber_id_raw",
        "person_id_raw",
        "dependent_seq_raw",
        "dob_raw",
        "relationship_raw",
    )

    def prepare_records(df: DataFrame) -> DataFrame:
        records = normalize_relationships(
            normalize_dates(distinct_records(df, *columns), config), config
        )
        return records.withColumn("years", age_in_years("dob_norm", policy.as_of))

    # Duplicates share a family key, so one shuffle on it covers both deduplication and the family statistics.
    regular_df, skewed_df = split_hot_groups(
        bronze.select(*LINEAGE_KEY, *columns), F.xxhash64(*_FAMILY_KEY)
    )
    records = _with_family_stats(
        prepare_records(repartition_by_row_count(regular_df, *_FAMILY_KEY))
    )
    if skewed_df is not None:
        records = records.unionByName(
            _with_skewed_family_stats(prepare_records(skewed_df))
        )
    # Use the order within the family, regardless of how far apart its records are in the file.
    position = sum(
        (F.col(ROW) > F.col(row_col)).cast("int")
        for row_col in ("head_row", "second_row")
    )
    features = {
        "age": F.col("years"),
        "dependent_seq": strip("dependent_seq_raw").try_cast("int"),
        "last_id_digit": F.regexp_substr("person_id_raw", F.lit(r"\d(?=\D*\z)")).cast(
            "int"
        ),
        "place_in_family": position,
        "years_below_head": F.col("head_years") - F.col("years"),
        "family_size": F.col("size"),
    }
    # Hold out whole families across all runs so the model is evaluated only on unseen people.
    is_held_out = F.sha2(F.coalesce("subscriber_id_raw", F.lit("")), 256) < "3"
    split = F.when(~F.col("relationship_norm").isin(*RELATIONSHIPS), "unknown").when(
        is_held_out, "test"
    )
    return records.select(
        *LINEAGE_KEY,
        split.otherwise("train").alias("split"),
        "relationship_norm",
        *(
            _bucketize(features[name], bounds).alias(name)
            for name, bounds in _BUCKET_BOUNDS.items()
        ),
    )


def _with_family_stats(records: DataFrame) -> DataFrame:
    """Add the family's `size` and `_top_ranked_aggregates` to each record, or nulls if it has no family."""
    family_window = Window.partitionBy(*_FAMILY_KEY)
    has_family = ~is_blank("subscriber_id_raw") & F.isnotnull(F.concat(*FILE_KEY))
    aggregates = {"size": F.count("*"), **_top_ranked_aggregates()}
    stat_cols = {
        name: F.when(has_family, expr.over(family_window))
        for name, expr in aggregates.items()
    }
    ranked = records.withColumn("rank", F.row_number().over(family_window.orderBy(ROW)))
    return ranked.withColumns(stat_cols).drop("rank")


def _with_skewed_family_stats(records: DataFrame) -> DataFrame:
    """Add the `_with_family_stats` columns for the few families too large for one task, such as placeholder ids."""
    members = records.filter(~is_blank("subscriber_id_raw"))
    top_ranked = top_per_group(
        members.select(*_FAMILY_KEY, ROW, "years"), _FAMILY_KEY, [ROW], 2
    )
    combined = union_by_name([members.select(*_FAMILY_KEY), top_ranked])
    aggregates = {"size": F.count_if(F.isnull("rank")), **_top_ranked_aggregates()}
    family_stats = combined.groupBy(*_FAMILY_KEY).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(records, family_stats, _FAMILY_KEY)


def _top_ranked_aggregates() -> dict[str, Column]:
    """Return aggregate expressions over a family's first two records by `rank`."""
    top_ranked_row = F.when(F.col("rank") <= 2, F.col(ROW))
    return {
        "head_row": F.min(top_ranked_row),
        "second_row": F.max(top_ranked_row),
        "head_years": F.max(F.when(F.col("rank") == 1, F.col("years"))),
    }


def _bucketize(value: Column, bounds: tuple[int, ...]) -> Column:
    return first_matching_level(
        {
            **{f"below_{bound}": value < bound for bound in bounds},
            "more": value.isNotNull(),
        }
    )
