"""Sync downstream tables with a warehouse's bronze table, which is not append-only: runs can be rerun or repaired."""

import posixpath
from collections.abc import Callable

from rosterforge import paths
from rosterforge.config import DEFAULT_POLICY, EligibilityPolicy, FeedConfig
from rosterforge.operators.silver import build_silver
from rosterforge.plans.publish import publish_runs
from rosterforge.sinks.run_table import RunTable, run_folder
from rosterforge.sinks.warehouse import Warehouse
from rosterforge.streaming.job import PollingJob, StreamJob


def sync_silver(warehouse: Warehouse, config: FeedConfig) -> PollingJob:
    """Keep the warehouse's silver table in sync with bronze."""

    def rebuild_run(run_id: str) -> None:
        warehouse.silver.replace_run(
            run_id, build_silver(warehouse.bronze.read(run_id), config)
        )

    return _sync_runs(warehouse.bronze, warehouse.silver, rebuild_run)


def sync_unified(
    warehouse: Warehouse, config: FeedConfig, policy: EligibilityPolicy = DEFAULT_POLICY
) -> PollingJob:
    """Keep the warehouse's unified table and rejection report in sync with bronze."""

    def rebuild_run(run_id: str) -> None:
        publish_runs(warehouse.bronze.read(run_id), [run_id], config, warehouse, policy)

    return _sync_runs(warehouse.bronze, warehouse.unified, rebuild_run)


def sync_monitor(
    warehouse: Warehouse, build_job: Callable[[str], StreamJob], folder: str
) -> PollingJob:
    """Keep a monitor over the warehouse's streams up to date. `build_job` creates it for a given folder.

    Monitors aggregate across all runs and cannot retract rows, so whenever bronze or payload data is
    replaced, the monitor is rebuilt from scratch in a new subfolder of `folder`.
    """

    def build_current_job() -> StreamJob:
        superseded_paths = [
            *warehouse.bronze.superseded(),
            *warehouse.payloads.superseded(),
        ]
        existing_versions = paths.list_child_names(warehouse.spark, folder)
        return build_job(
            f"{folder}/{max(['0', *existing_versions, *map(posixpath.basename, superseded_paths)])}"
        )

    return PollingJob(
        warehouse.spark,
        lambda: build_current_job().catch_up(),
        lambda: build_current_job().read(),
    )


def _sync_runs(
    source: RunTable, target: RunTable, rebuild_run: Callable[[str], None]
) -> PollingJob:
    """Rebuild each run whose source version changed since its last build, without scanning other runs."""

    def rebuild_stale_runs() -> None:
        for run_id in source.run_ids():
            marker_path = f"{target.path}/_built_from/{run_folder(run_id)}"
            version = source.version(run_id)
            if paths.read_text(source.spark, marker_path) != version:
                rebuild_run(run_id)
                paths.write_text(source.spark, marker_path, version)

    return PollingJob(source.spark, rebuild_stale_runs, target.read)
