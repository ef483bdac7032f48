"""Rebuild bronze from stored payloads to backfill mapping changes when source files are no longer available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.config import FeedConfig
from rosterforge.operators.bronze import capture_extra_fields, hash_records, map_columns
from rosterforge.operators.copies import deduplicate_by_lineage
from rosterforge.operators.fields import parse_payloads
from rosterforge.schemas import BRONZE, LINEAGE_KEY, MAPPED_COLUMNS, RECORD_KEY, VENDOR

_VALUE_COLUMNS = tuple(name for name in BRONZE.names if name not in LINEAGE_KEY)
_REBUILT_COLUMNS = (*MAPPED_COLUMNS, "extra_payload")


def replay_payloads(
    bronze: DataFrame, payloads: DataFrame, config: FeedConfig
) -> DataFrame:
    """Return bronze with the payloads of configured vendors remapped and the previous values in `old_values`.

    Records without a payload pass through unchanged, and orphan payloads become new records. Rebuilt records
    retain columns not derived from the mapping, such as the hash and timestamp. `old_values` is in
    `MAPPED_COLUMNS` order, and is null if none of those columns changed.
    """
    existing = deduplicate_by_lineage(bronze).select(
        *LINEAGE_KEY, F.struct(*_VALUE_COLUMNS).alias("old")
    )
    rebuilt = _payloads_to_bronze(payloads, config).select(
        *LINEAGE_KEY, F.struct(*_VALUE_COLUMNS).alias("new")
    )
    joined = existing.join(rebuilt, list(RECORD_KEY), "full")
    newer = F.coalesce("new", "old")
    older = F.coalesce("old", "new")
    merged = joined.withColumns(
        {
            name: (newer if name in _REBUILT_COLUMNS else older)[name]
            for name in _VALUE_COLUMNS
        }
    )
    old_values = F.array(*(F.col("old")[name] for name in MAPPED_COLUMNS))
    return merged.select(
        *BRONZE.names,
        F.nullif(old_values, F.array(*MAPPED_COLUMNS)).alias("old_values")
    )


def replay_changes(replayed: DataFrame) -> DataFrame:
    """Return one row per record and mapped column whose value was changed by `replay_payloads`."""
    zipped_values = F.arrays_zip(
        F.lit(list(MAPPED_COLUMNS)), "old_values", F.array(*MAPPED_COLUMNS)
    )
    unpivoted = replayed.select(
        *LINEAGE_KEY,
        F.inline(zipped_values).alias("column_name", "old_value", "new_value")
    )
    return unpivoted.filter(~F.equal_null("old_value", "new_value"))


def _payloads_to_bronze(payloads: DataFrame, config: FeedConfig) -> DataFrame:
    # The downstream join needs this shuffle anyway. Repartitioning first also distributes the parsing evenly.
    vendor_payloads = payloads.filter(F.col(VENDOR).isin(config.vendors())).repartition(
        *RECORD_KEY
    )
    records = hash_records(
        parse_payloads(
            vendor_payloads.withColumnRenamed("record_hash_raw", "stored_hash")
        )
    )
    records = records.withColumn(
        "record_hash_raw", F.coalesce("stored_hash", "record_hash_raw")
    )
    return capture_extra_fields(map_columns(records, config), config)
