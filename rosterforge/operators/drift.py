"""Detect vendor schema drift, both in new deliveries against the feed configuration and across stored runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.config import FeedConfig
from rosterforge.functions.documents import flatten_entries, json_type, parse_shape
from rosterforge.functions.expressions import vendor_value
from rosterforge.scale.checkpoints import materialize
from rosterforge.schemas import FILE, RUN, VENDOR


def schema_drift(records: DataFrame, config: FeedConfig) -> DataFrame:
    """Report each file's unexpected (`added`) and missing (`dropped`) fields relative to its feed configuration."""
    field_key = (VENDOR, FILE, "field_name")
    # A record without fields keeps a row with a null name, so that its file is still compared.
    exploded = records.select(
        VENDOR, FILE, F.explode_outer("fields").alias("field_name", "value")
    )
    observed = materialize(
        exploded.groupBy(*field_key).agg(F.count("value").alias("filled_records"))
    )

    known_fields = {
        feed.source_vendor: [*feed.used_fields, *feed.internal_fields]
        for feed in config.feeds
    }
    known_field = F.explode(
        F.array_distinct(vendor_value(known_fields, "array<string>"))
    ).alias("field_name")
    expected = (
        observed.select(VENDOR, FILE)
        .distinct()
        .select("*", known_field, F.lit(True).alias("is_known"))
    )
    fields = observed.filter(F.isnotnull("field_name")).join(
        expected, list(field_key), "full"
    )

    drift = F.when(F.isnull("is_known"), "added").when(
        F.isnull("filled_records"), "dropped"
    )
    mapped_fields = {
        feed.source_vendor: list(feed.columns.values()) for feed in config.feeds
    }
    return fields.filter(drift.isNotNull()).select(
        *field_key,
        drift.alias("drift"),
        F.array_contains(
            vendor_value(mapped_fields, "array<string>"), F.col("field_name")
        ).alias("is_mapped"),
        F.coalesce("filled_records", F.lit(0)).alias("filled_records"),
    )


def payload_schema_history(
    payloads: DataFrame, column_mappings: DataFrame
) -> DataFrame:
    """Return the row count, first and last run, and mapping status for each vendor, field and JSON type."""
    field_type_key = (VENDOR, "field_name", "json_type")
    entry = F.inline(flatten_entries(parse_shape("raw_payload_json"))).alias(
        "field_name", "value"
    )
    fields = payloads.select(VENDOR, RUN, entry).withColumn(
        "json_type", json_type(F.col("value"))
    )
    # Pre-aggregate by run so the pass over all fields uses a hash aggregate; string min/max would force a sort.
    run_counts = fields.groupBy(*field_type_key, RUN).count()
    history = run_counts.groupBy(*field_type_key).agg(
        F.sum("count").alias("payload_rows"),
        F.min(RUN).alias("first_run_id"),
        F.max(RUN).alias("last_run_id"),
    )
    mapped_fields = column_mappings.select(
        VENDOR, F.col("source_column").alias("field_name")
    ).distinct()
    flagged = history.join(
        mapped_fields.withColumn("is_mapped", F.lit(True)),
        [VENDOR, "field_name"],
        "left",
    )
    return flagged.fillna({"is_mapped": False})
