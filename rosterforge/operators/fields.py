"""Operations on the `fields` map of source records (see `sources.records`): all vendor fields, by original name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.dates import date_in_path
from rosterforge.functions.documents import flat_fields, parse_object
from rosterforge.schemas import FILE


def flatten_nested(records: DataFrame) -> DataFrame:
    """Derive `fields` from `document`, flattening nested objects into `parent.key` entries."""
    return records.withColumn("fields", flat_fields("document"))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse stored payloads back into source records."""
    columns = {
        "source_extract_date": date_in_path(FILE),
        "text": F.col("raw_payload_json"),
        "document": parse_object("raw_payload_json"),
    }
    return flatten_nested(payloads.withColumns(columns))


def explode_fields(
    records: DataFrame, map_column: str, *passthrough_columns: str
) -> DataFrame:
    """Explode a map into one row per entry, with `passthrough_columns` followed by `field_name` and `field_value`."""
    # With a plain `explode`, Spark would infer a filter that parses every record a second time.
    field = F.explode_outer(map_column).alias("field_name", "field_value")
    return records.select(*passthrough_columns, field).filter(F.isnotnull("field_name"))
