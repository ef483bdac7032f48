"""Transform source records (see `sources.records`) into the bronze and payload tables.

Values stay raw: fields are renamed and split birth dates are concatenated, but nothing is trimmed, recased
or parsed. Every step is a projection, and a single query plan covers all vendors.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rosterforge.config import FeedConfig, FeedSpec, Run
from rosterforge.functions.dates import join_date_parts
from rosterforge.functions.documents import canonical_json, parse_object, get_json_value
from rosterforge.functions.expressions import evaluate_once, vendor_case, vendor_value
from rosterforge.schemas import MAPPED_COLUMNS, RUN, TEXT, VENDOR

# Column metadata key for the extra field that a column was promoted from.
_PROMOTED_FROM = "promoted_from"


def stage_records(records: DataFrame, config: FeedConfig, run: Run) -> DataFrame:
    """Add all bronze and payload table columns to the source records."""
    records = hash_records(capture_payload(records, config))
    records = capture_extra_fields(map_columns(records, config), config)
    return add_lineage(records, run)


def capture_payload(records: DataFrame, config: FeedConfig) -> DataFrame:
    """Add `raw_payload_json`: the original line for JSON feeds, even if malformed, otherwise the fields as JSON."""
    is_json = F.col(VENDOR).isin(config.vendors("jsonl"))
    payload = F.when(is_json, F.col("text")).otherwise(F.to_json("fields"))
    return records.withColumn("raw_payload_json", payload)


def hash_records(records: DataFrame) -> DataFrame:
    """Add `record_hash_raw`, which ignores field order, spacing, escapes, file dialect and lineage.

    Documents and field maps are both serialized with sorted keys. Malformed lines are hashed as raw text.
    """
    canonical = F.coalesce(canonical_json("document", "text"), "raw_payload_json")
    return records.withColumn("record_hash_raw", F.sha2(canonical, 256))


def assemble_split_date(records: DataFrame, config: FeedConfig) -> DataFrame:
    """Add `assembled_dob` for JSON feeds that send the birth date as separate year, month and day fields."""
    dob_fields = {
        feed.source_vendor: feed.dob_fields for feed in config.feeds if feed.is_json
    }
    assembled = vendor_case(
        dob_fields,
        lambda names: join_date_parts(*map(_raw_json_value, names)),
        "string",
    )
    return records.withColumn("assembled_dob", assembled)


def json_field(name: str) -> Column:
    """Extract a JSON field by dotted path. For `dob_raw`, prefer the date added by `assemble_split_date`."""
    return (
        F.coalesce("assembled_dob", _raw_json_value(name))
        if name == "dob_raw"
        else _raw_json_value(name)
    )


def map_columns(records: DataFrame, config: FeedConfig) -> DataFrame:
    """Add the content columns: the feed's plan type and provider, and the mapped vendor fields.

    Each column takes the first non-null value among its mapped field, a field of the same name and its fallbacks.
    """
    json_feeds = {
        feed.source_vendor: _candidate_fields(feed, config)
        for feed in config.feeds
        if feed.is_json
    }
    table_feeds = {
        feed.source_vendor: _candidate_fields(feed, config)
        for feed in config.feeds
        if not feed.is_json
    }
    json_values = vendor_case(json_feeds, _first_json_values, "array<string>")
    candidates = vendor_value(table_feeds, "array<array<string>>")
    table_values = evaluate_once(
        F.col("fields"), lambda fields: _first_table_values(fields, candidates)
    )
    mapped = assemble_split_date(records, config).withColumn(
        "values", F.coalesce(json_values, table_values)
    )

    columns = {name: F.col("values")[i] for i, name in enumerate(MAPPED_COLUMNS)}
    columns["plan_type"] = vendor_value(
        {feed.source_vendor: feed.plan_type for feed in config.feeds}
    )
    columns["provider"] = vendor_value(
        {feed.source_vendor: feed.provider for feed in config.feeds}
    )
    return mapped.withColumns(columns).drop("assembled_dob", "values")


def capture_extra_fields(records: DataFrame, config: FeedConfig) -> DataFrame:
    """Capture unmapped fields as a map in `extra_fields` and as JSON in `extra_payload`."""
    used_fields = {
        feed.source_vendor: [*feed.used_fields, *MAPPED_COLUMNS]
        for feed in config.feeds
    }
    extra_fields = evaluate_once(
        F.array_except(
            F.map_keys("fields"), vendor_value(used_fields, "array<string>")
        ),
        lambda names: F.map_from_arrays(names, _look_up_fields(F.col("fields"), names)),
    )
    extra_payload = F.when(F.size("extra_fields") > 0, F.to_json("extra_fields"))
    return records.withColumn("extra_fields", extra_fields).withColumn(
        "extra_payload", extra_payload
    )


def add_lineage(records: DataFrame, run: Run) -> DataFrame:
    """Add the run ID, which completes the lineage key, and the ingestion timestamp."""
    return records.withColumns(
        {RUN: F.lit(run.id), "ingested_at": F.lit(run.started_at)}
    )


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, filling missing columns with null and dropping extra ones."""
    existing = set(df.columns)
    missing = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing
    }
    return (df.withColumns(missing) if missing else df).select(*schema.names)


def extra_field(field: str, data_type: str = "string") -> Column:
    """Extract a field from a stored `extra_payload`. As a `variant`, it is null only if the field was not sent."""
    return get_json_value(parse_object("extra_payload"), [field], data_type)


def with_promoted_column(schema: StructType, field: str, column: str) -> StructType:
    """Append a column for an extra field to a bronze schema, recording the source field in its metadata."""
    other_columns = [existing for existing in schema if existing.name != column]
    return StructType(
        [*other_columns, StructField(column, TEXT, metadata={_PROMOTED_FROM: field})]
    )


def fill_promoted_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Populate the schema's promoted columns, if any, from `extra_payload`."""
    for column in schema:
        if _PROMOTED_FROM in column.metadata:
            df = df.withColumn(
                column.name, extra_field(column.metadata[_PROMOTED_FROM])
            )
    return df


def _candidate_fields(
    feed: FeedSpec, config: FeedConfig
) -> tuple[tuple[str, ...], ...]:
    """Return the candidate source fields for each mapped column, in priority order."""
    return tuple(
        tuple(
            dict.fromkeys(
                [feed.columns.get(name, name), name, *config.fallbacks.get(name, ())]
            )
        )
        for name in MAPPED_COLUMNS
    )


@cache
def _first_json_values(candidates: tuple[tuple[str, ...], ...]) -> Column:
    return F.array(*(F.coalesce(*map(json_field, names)) for names in candidates))


def _first_table_values(fields: Column, candidates: Column) -> Column:
    return F.transform(
        candidates,
        lambda names: F.get(F.array_compact(_look_up_fields(fields, names)), 0),
    )


def _look_up_fields(fields: Column, names: Column) -> Column:
    return F.transform(names, lambda name: fields[name])


def _raw_json_value(name: str) -> Column:
    return get_json_value(F.col("document"), name.split("."))
