"""Suggest a column mapping for a new vendor from its value distributions, ignoring field names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.expressions import nested_literal
from rosterforge.functions.text import as_code, is_blank, strip
from rosterforge.operators.fields import explode_fields
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.groups import top_per_group
from rosterforge.scale.joins import lookup_join
from rosterforge.schemas import MAPPED_COLUMNS

# Symbols for uppercase letters, other letters, digits and punctuation in a value's shape.
_CHARACTER_CLASSES = {
    r"\p{Lu}": "A",
    r"[\p{L}&&[^A]]": "a",
    r"\d": "9",
    r"[^Aa9 ]": "-",
}
_NUM_FEATURE_TYPES = 3


def suggest_column_mapping(
    bronze: DataFrame, records: DataFrame, min_confidence: float = 0.15
) -> DataFrame:
    """Match each field of the source `records` to the most similar `bronze` column, if any.

    Each value yields three feature types: the value itself, its shape (`MD-110` is `AA-999`) and its collapsed
    shape (`A-9`). `confidence` is the overlap (Bhattacharyya coefficient) of the field and column distributions,
    averaged over these types. Pairs are matched greedily by similarity, and each column is used at most once.
    """
    source_values = materialize(
        explode_fields(records, "fields").toDF("source_column", "value")
    )
    bronze_values = bronze.unpivot(
        [], list(MAPPED_COLUMNS), "canonical_column", "value"
    )
    joined = _feature_distributions(source_values, "source_column").join(
        _feature_distributions(bronze_values, "canonical_column"), ["look", "view"]
    )
    overlap = (
        F.sum(F.sqrt(F.col("source_column_share") * F.col("canonical_column_share")))
        / _NUM_FEATURE_TYPES
    )
    # Round so that floating-point summation order across tasks cannot break ties.
    confidence = F.least(F.round(overlap, 9), F.lit(1.0)).alias("confidence")
    similarities = joined.groupBy("source_column", "canonical_column").agg(confidence)

    suggestions = _match_fields_to_columns(
        similarities.filter(F.col("confidence") >= min_confidence)
    )
    suggestion_map = nested_literal(
        suggestions, "map<string,struct<column:string,confidence:double>>"
    )
    suggestion = suggestion_map[F.col("source_column")]
    fields = source_values.groupBy("source_column").agg(
        F.count("value").alias("filled_values")
    )
    return fields.withColumns(
        {
            "canonical_column": suggestion["column"],
            "confidence": F.coalesce(suggestion["confidence"], F.lit(0.0)),
        }
    )


def _feature_distributions(df: DataFrame, column: str) -> DataFrame:
    """Return each feature's (`look`) relative frequency per column and feature type (`view`), ignoring blanks."""
    value_counts = materialize(
        df.filter(~is_blank("value")).groupBy(column, "value").count()
    )
    shape = strip("value")
    for char_class, symbol in _CHARACTER_CLASSES.items():
        shape = F.regexp_replace(shape, char_class, symbol)
    collapsed_shape = F.regexp_replace("shape", r"(.)\1++", "$1")
    feature = F.posexplode(F.array(as_code("value"), "shape", collapsed_shape)).alias(
        "view", "look"
    )
    features = value_counts.withColumn("shape", shape).select(column, "count", feature)
    feature_counts = features.groupBy(column, "view", "look").agg(
        F.sum("count").alias("count")
    )
    totals = value_counts.groupBy(column).agg(F.sum("count").alias("total"))
    frequency = (F.col("count") / F.col("total")).alias(f"{column}_share")
    return lookup_join(feature_counts, totals, [column], "inner").select(
        column, "view", "look", frequency
    )


def _match_fields_to_columns(similarities: DataFrame) -> dict[str, dict]:
    # The other columns can match at most 15 fields, so only the top 16 candidates per column are needed.
    order = [F.desc("confidence"), "source_column"]
    candidates = top_per_group(
        similarities, ["canonical_column"], order, len(MAPPED_COLUMNS)
    ).collect()
    suggestions, matched_columns = {}, set()
    for pair in sorted(
        candidates,
        key=lambda pair: (-pair.confidence, pair.canonical_column, pair.rank),
    ):
        if (
            pair.source_column not in suggestions
            and pair.canonical_column not in matched_columns
        ):
            suggestions[pair.source_column] = {
                "column": pair.canonical_column,
                "confidence": pair.confidence,
            }
            matched_columns.add(pair.canonical_column)
    return suggestions
