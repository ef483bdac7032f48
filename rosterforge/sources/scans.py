"""Read one vendor's files as a DataFrame with one column per declared field."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.config import FeedConfig, FeedSpec
from rosterforge.operators.bronze import assemble_split_date, json_field
from rosterforge.schemas import FILE, ROW
from rosterforge.sources.landing import read_delivery
from rosterforge.sources.records import read_records

Fields = Sequence[str] | Mapping[str, str]


def scan_feed(files: DataFrame, feed: FeedSpec, fields: Fields) -> DataFrame:
    """Read a feed's records from landed files, selecting `fields` by exact name regardless of position.

    `fields` is a list of names or a column-to-field mapping. Missing fields are null, and unreadable files
    yield no rows. JSON feeds also get a `malformed` column and expose the assembled field `dob_raw`.
    """
    return _select_fields(read_records(files, FeedConfig((feed,))), feed, fields)


def scan_folder(
    spark: SparkSession, input_dir: str, feed: FeedSpec, fields: Fields
) -> DataFrame:
    """Like `scan_feed`, but read the feed's files recursively from a folder, regardless of file size."""
    config = FeedConfig((feed,))
    return _select_fields(
        read_delivery(spark, input_dir, config).records(config), feed, fields
    )


def _select_fields(records: DataFrame, feed: FeedSpec, fields: Fields) -> DataFrame:
    columns = (
        fields if isinstance(fields, Mapping) else {field: field for field in fields}
    )
    if feed.is_json:
        malformed = F.isnull("document").alias("malformed")
        derived_fields = {"dob_raw": F.col("assembled_dob")}
        values = (
            derived_fields.get(field, json_field(field)).alias(name)
            for name, field in columns.items()
        )
        return assemble_split_date(records, FeedConfig((feed,))).select(
            FILE, ROW, malformed, *values
        )
    return records.select(
        FILE,
        ROW,
        *(F.col("fields")[field].alias(name) for name, field in columns.items())
    )
