"""Exact profiling of the content columns. See `sketches` for cheaper approximations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.text import is_blank
from rosterforge.operators.copies import distinct_records
from rosterforge.schemas import CONTENT_COLUMNS, VENDOR


def column_profile(bronze: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and mode per vendor and content column."""
    records = distinct_records(bronze, *CONTENT_COLUMNS)
    unpivoted = records.unpivot(VENDOR, list(CONTENT_COLUMNS), "column_name", "value")
    value_counts = unpivoted.groupBy(VENDOR, "column_name", "value").count()

    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return value_counts.groupBy(VENDOR, "column_name").agg(
        F.sum(count).alias("records"),
        F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_values"),
        F.sum(F.when(value.isNotNull() & is_blank("value"), count).otherwise(0)).alias(
            "blank_values"
        ),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )
