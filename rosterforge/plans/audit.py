"""Read-only integrity checks and data-quality audits of a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.config import FeedConfig
from rosterforge.operators import integrity, quality
from rosterforge.schemas import RUN, VENDOR
from rosterforge.sinks.warehouse import Warehouse


def latest_run_id(warehouse: Warehouse) -> str | None:
    """Return the maximum run id in silver, or None if the table is empty."""
    return integrity.latest_run(warehouse.silver.read()).first()[RUN]


def validate_warehouse(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Return the integrity report for one run or all runs. An empty warehouse gives an empty report."""
    layers = (
        warehouse.bronze.read(),
        warehouse.payloads.read(),
        warehouse.silver.read(),
    )
    return integrity.validate_runs(*layers, run_id)


def audit_warehouse(
    warehouse: Warehouse, config: FeedConfig, run_id: str | None = None
) -> dict[str, DataFrame]:
    """Return the data-quality reports for one run or all runs, keyed by name in display order."""
    bronze = warehouse.bronze.read(run_id)
    silver = warehouse.silver.read(run_id)
    # Column mappings for nested feeds can fail silently.
    column = "first_name_raw"
    json_paths = {
        feed.source_vendor: feed.columns.get(column, column)
        for feed in config.feeds
        if feed.is_json
    }
    extraction = integrity.verify_extraction(
        bronze, warehouse.payloads.read(run_id), column, json_paths
    )
    sort_order = (VENDOR, F.desc("record_count"))
    return {
        "data_audit": quality.data_audit(bronze, config, extraction, silver).orderBy(
            VENDOR
        ),
        "relationship_matrix": quality.relationship_matrix(bronze, config).orderBy(
            *sort_order
        ),
        "status_matrix": quality.status_matrix(bronze).orderBy(*sort_order),
        "dob_review": quality.dob_review(quality.dob_matrix(bronze, config)).orderBy(
            *sort_order
        ),
    }
