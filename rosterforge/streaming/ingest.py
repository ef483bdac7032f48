"""Ingest vendor files as they land, into the same warehouse tables that the batch jobs use.

The run's manifest tracks loaded files, so no file is loaded twice. If a `policy` is given, adding files also
validates the layers and publishes the run's members and rejection report.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.config import EligibilityPolicy, FeedConfig, Run
from rosterforge.plans.load import Load
from rosterforge.plans.publish import validate_and_publish_run
from rosterforge.scale.checkpoints import materialize
from rosterforge.schemas import FILE, VENDOR
from rosterforge.sinks.run_table import run_folder
from rosterforge.sinks.warehouse import Warehouse
from rosterforge.sources.delivery import Delivery
from rosterforge.sources.landing import (
    MAX_WHOLE_FILE_BYTES,
    build_delivery,
    list_files,
    require_folder,
)
from rosterforge.streaming.job import PollingJob, StreamJob


def ingest_files(
    files_df: DataFrame,
    config: FeedConfig,
    run: Run,
    warehouse: Warehouse,
    policy: EligibilityPolicy | None = None,
) -> StreamJob:
    """Ingest a stream of landed files, one file per row. Failed files are recorded only in the manifest."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        new_files_df = _filter_new_files(batch_df.select(FILE, VENDOR), run, warehouse)
        _load_and_publish(
            Load(Delivery(batch_df, new_files_df), config, warehouse, run), policy
        )

    folder = f"{warehouse.path}/ingest/{run_folder(run.id)}"
    return StreamJob(
        files_df.writeStream.foreachBatch(load_batch),
        folder,
        lambda: warehouse.bronze.read(run.id),
    )


def ingest_folder(
    input_dir: str,
    config: FeedConfig,
    run: Run,
    warehouse: Warehouse,
    policy: EligibilityPolicy | None = None,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> PollingJob:
    """Like `ingest_files`, but poll a folder recursively for files of any name or size.

    Each file is ingested as soon as it is discovered, so it must be fully written before it is moved into the folder.
    """
    require_folder(warehouse.spark, input_dir)

    def load_new_files() -> None:
        new_files_df = _filter_new_files(
            list_files(warehouse.spark, input_dir, config), run, warehouse
        )
        delivery = build_delivery(
            new_files_df, new_files_df.select(FILE, VENDOR), input_dir, whole_file_bytes
        )
        _load_and_publish(Load(delivery, config, warehouse, run), policy)

    return PollingJob(
        warehouse.spark, load_new_files, lambda: warehouse.bronze.read(run.id)
    )


def _filter_new_files(files_df: DataFrame, run: Run, warehouse: Warehouse) -> DataFrame:
    processed_df = warehouse.manifests.read(run.id).filter(F.col("sha256") != "")
    return materialize(files_df.join(processed_df, FILE, "left_anti"))


def _load_and_publish(load: Load, policy: EligibilityPolicy | None) -> None:
    warehouse, run_id = load.warehouse, load.run.id
    if not load.delivery.expected.isEmpty():
        load.append()
    loaded_at = warehouse.manifests.committed_at(run_id)
    # Comparing commit times also recovers from a job that stopped between loading and publishing.
    if (
        policy
        and loaded_at
        and loaded_at >= (warehouse.unified.committed_at(run_id) or 0)
    ):
        validate_and_publish_run(warehouse, run_id, load.config, policy)
