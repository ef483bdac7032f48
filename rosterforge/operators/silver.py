"""Silver layer: normalize names, parse dates and standardize relationship codes. No rows are rejected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.config import FeedConfig
from rosterforge.functions.dates import parse_vendor_date
from rosterforge.functions.expressions import vendor_value
from rosterforge.functions.text import as_code, normalize_name
from rosterforge.operators.copies import deduplicate_by_lineage
from rosterforge.schemas import BRONZE, OTHER_RELATIONSHIP, SILVER

SILVER_INPUTS = tuple(name for name in SILVER.names if name in BRONZE.names)


def normalize_names(df: DataFrame) -> DataFrame:
    """Add `first_name_norm` and `last_name_norm`."""
    return df.withColumns(
        {f"{n}_norm": normalize_name(f"{n}_raw") for n in ("first_name", "last_name")}
    )


def normalize_dates(df: DataFrame, config: FeedConfig) -> DataFrame:
    """Add `dob_norm`, which is null unless `dob_raw` is a valid date in the vendor's format."""
    return df.withColumn("dob_norm", parse_vendor_date("dob_raw", config.dob_formats))


def normalize_relationships(df: DataFrame, config: FeedConfig) -> DataFrame:
    """Add `relationship_norm`, defaulting to `OTHER` if `relationship_raw` is not mapped for the vendor."""
    mapped = vendor_value(config.relationship_codes, "map<string,string>")[
        as_code("relationship_raw")
    ]
    return df.withColumn(
        "relationship_norm", F.coalesce(mapped, F.lit(OTHER_RELATIONSHIP))
    )


def normalize(df: DataFrame, config: FeedConfig) -> DataFrame:
    """Add all four normalized columns."""
    return normalize_relationships(normalize_dates(normalize_names(df), config), config)


def to_silver(records: DataFrame, config: FeedConfig) -> DataFrame:
    """Project each bronze row to a silver row with raw and normalized values. Safe for streaming."""
    return (
        normalize(records, config)
        .withColumn("cleaned_at", F.current_timestamp())
        .select(*SILVER.names)
    )


def build_silver(bronze: DataFrame, config: FeedConfig) -> DataFrame:
    """Deduplicate bronze by lineage key and return one silver row per record."""
    return to_silver(deduplicate_by_lineage(bronze), config)
