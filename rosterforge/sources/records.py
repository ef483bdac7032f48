"""Parse vendor files into source records: one row per record, with a common schema for all formats.

In addition to its file and `source_row`, a source record has:

- `text`: the raw record;
- `document`: the parsed JSON object; null for other formats and for malformed lines;
- `fields`: a map from vendor field names to string values, so files with different headers can be
  read together and unexpected fields are preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterforge.config import FeedConfig
from rosterforge.functions.dates import date_in_path
from rosterforge.functions.documents import flat_fields, parse_object
from rosterforge.functions.expressions import evaluate_once
from rosterforge.schemas import FILE, ROW, VENDOR
from rosterforge.sources.blocks import read_blocks, repartition_blocks
from rosterforge.sources.dialects import split_fields


def read_records(files: DataFrame, config: FeedConfig) -> DataFrame:
    """Read source records from all readable files of configured vendors."""
    configured_files = files.filter(F.col(VENDOR).isin(config.vendors()))
    return parse_blocks(
        repartition_blocks(read_blocks(configured_files, config)), config
    )


def number_source_rows(blocks: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode blocks into one row per record, with `text` and `source_row` (1 to N per file, in file order).

    With `keep_empty`, an empty block yields a row with both columns null, so no file is dropped.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    records = blocks.select("*", explode("records").alias("offset", "text"))
    numbered = records.withColumn(ROW, F.col("first_row") + F.col("offset"))
    return numbered.drop("records", "first_row", "offset")


def parse_blocks(
    blocks: DataFrame, config: FeedConfig, keep_empty: bool = False
) -> DataFrame:
    """Parse blocks into source records. Values remain untrimmed strings; empty tabular fields become null."""
    block_columns = {
        "source_extract_date": date_in_path(FILE),
        "layout": _sorted_header_positions(F.col("header")),
    }
    records = number_source_rows(blocks.withColumns(block_columns), keep_empty)
    is_json = F.col(VENDOR).isin(config.vendors("jsonl"))
    records = records.withColumn("document", F.when(is_json, parse_object("text")))

    def reorder_values(values: Column) -> Column:
        return F.transform(
            "layout.position",
            lambda index: F.when(F.get(values, index) != "", F.get(values, index)),
        )

    tabular_fields = F.map_from_arrays(
        "layout.name",
        evaluate_once(split_fields(F.col("text"), config), reorder_values),
    )
    fields = F.when(is_json, flat_fields("document")).otherwise(tabular_fields)
    return records.withColumn("fields", fields).drop("header", "layout")


def _sorted_header_positions(header: Column) -> Column:
    """Return the sorted header names, each with the index of its first occurrence.

    Sorting ensures that equal records produce identical maps and hashes, regardless of source column order.
    """
    names = F.sort_array(F.array_distinct(F.array_remove(header, "")))
    return F.transform(
        names,
        lambda name: F.struct(
            name.alias("name"),
            (F.array_position(header, name) - 1).cast("int").alias("position"),
        ),
    )
