"""Crash-safe folder replacement using staged writes."""

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rosterforge import paths

_INCOMING = "_incoming"
_REPLACED = "_replaced"
_JOURNAL = "_swapping.json"


@dataclass(frozen=True)
class StagedFolderStore:
    """Manages staged replacement of the folders under `root`, identified by relative path.

    New data is first written and committed under `_incoming/`. Each old folder is then moved to
    `_replaced/`, where it is kept until cleaned up externally, and the new one is moved into place. If a
    job is interrupted between the two moves, readers fall back to the backup and the next writer restores it.
    """

    spark: SparkSession
    root: str

    def replace(self, write_staged: Callable[[str], list[str]]) -> None:
        """Call `write_staged` with a new staging directory, then swap in the relative paths it returns."""
        swap_id = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        staging_dir = f"{self.root}/{_INCOMING}/{swap_id}"
        try:
            names = write_staged(staging_dir)
        except Exception:
            paths.remove_scratch_folder(self.spark, staging_dir)
            raise
        top_level_names = {name.partition("/")[0] for name in names}
        for name, backup_dir in self.displaced().items():
            if name.partition("/")[0] in top_level_names:
                paths.move(self.spark, f"{backup_dir}/{name}", f"{self.root}/{name}")
        existing_names = {
            name for name in names if paths.exists(self.spark, f"{self.root}/{name}")
        }
        if existing_names:
            paths.write_text(
                self.spark,
                f"{staging_dir}/{_JOURNAL}",
                json.dumps(sorted(existing_names)),
            )
        for name in names:
            if name in existing_names:
                paths.move(
                    self.spark,
                    f"{self.root}/{name}",
                    f"{self.root}/{_REPLACED}/{swap_id}/{name}",
                )
            paths.move(self.spark, f"{staging_dir}/{name}", f"{self.root}/{name}")
        paths.remove_scratch_folder(self.spark, staging_dir)

    def displaced(self) -> dict[str, str]:
        """Map each folder that has been moved out but not yet replaced to its backup directory."""
        backup_dirs = {}
        for swap_id in paths.list_child_names(self.spark, f"{self.root}/{_INCOMING}"):
            backup_dir = f"{self.root}/{_REPLACED}/{swap_id}"
            journal = paths.read_text(
                self.spark, f"{self.root}/{_INCOMING}/{swap_id}/{_JOURNAL}"
            )
            for name in (
                json.loads(journal)
                if journal and paths.exists(self.spark, backup_dir)
                else ()
            ):
                target_exists = paths.exists(self.spark, f"{self.root}/{name}")
                if not target_exists and paths.exists(
                    self.spark, f"{backup_dir}/{name}"
                ):
                    backup_dirs[name] = backup_dir
        return backup_dirs

    def locate(self, name: str) -> str:
        """Return a folder's read path, falling back to its backup if a swap is incomplete."""
        return f"{self.displaced().get(name, self.root)}/{name}"

    def superseded(self) -> list[str]:
        """List the backup directories eligible for cleanup, oldest first."""
        swap_ids = paths.list_child_names(self.spark, f"{self.root}/{_REPLACED}")
        return sorted(
            {f"{self.root}/{_REPLACED}/{swap_id}" for swap_id in swap_ids}
            - {*self.displaced().values()}
        )
