"""Storage for each run's JSON manifest and a copy of the most recently written one."""

import math
from dataclasses import dataclass
from datetime import UTC

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rosterforge import paths
from rosterforge.config import Run
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.joins import union_by_name
from rosterforge.schemas import FILE, LONG, MANIFEST, RUN, TEXT, table
from rosterforge.sinks.formats import empty_dataframe, reader, writer
from rosterforge.sinks.swaps import StagedFolderStore

_RUN_PREFIX = "run_"
_ENTRY = StructType([field for field in MANIFEST if field.name != RUN])
DOCUMENT = table(
    load_run_id=TEXT,
    ingested_at_utc=TEXT,
    input_dir=TEXT,
    file_count=LONG,
    page=LONG,
    pages=LONG,
    files=ArrayType(_ENTRY),
)


@dataclass(frozen=True)
class ManifestStore:
    """Stores manifests as one JSON document per page of about `page_files` entries, to bound task memory.

    Regardless of manifest size, each page contains the run's ID, start time, input directory and total
    `file_count`, the 1-based `page` number, the total number of `pages`, and its nested file entries.
    """

    spark: SparkSession
    path: str
    page_files: int = 20_000

    def write(self, entries_df: DataFrame, run: Run, input_dir: str) -> None:
        """Write a run's manifest and make it the latest. The previous one stays until the write completes."""
        entries_df = materialize(entries_df)
        file_count = entries_df.count()
        num_pages = max(math.ceil(file_count / self.page_files), 1)
        page = (F.pmod(F.xxhash64(FILE), F.lit(num_pages)) + 1).alias("page")
        pages_df = self.spark.range(1, num_pages + 1, numPartitions=1).toDF("page")
        paged_df = union_by_name(
            [entries_df.select(page, F.struct(*_ENTRY.names).alias("entry")), pages_df]
        )
        started_at = run.started_at.astimezone(UTC).isoformat(timespec="seconds")
        metadata = {RUN: run.id, "ingested_at_utc": started_at, "input_dir": input_dir}
        metadata |= {"file_count": file_count, "pages": num_pages}
        documents_df = paged_df.groupBy("page").agg(
            F.sort_array(F.collect_list("entry")).alias("files")
        )
        documents_df = documents_df.withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )

        def write_staged(staging_dir: str) -> list[str]:
            # The run's own copy goes last because a restarted job uses it as this step's completion marker.
            names = [_manifest_name(None), _manifest_name(run.id)]
            for name in names:
                writer(documents_df.select(*DOCUMENT.names), "json").save(
                    f"{staging_dir}/{name}"
                )
            return names

        self._folders.replace(write_staged)

    def documents(self, run_id: str | None = None) -> DataFrame:
        """Read a run's manifest (the latest by default) as one row per page."""
        folder = self._folders.locate(_manifest_name(run_id))
        if paths.committed_at(self.spark, folder) is None:
            return empty_dataframe(self.spark, DOCUMENT)
        return reader(self.spark, DOCUMENT, "json").load(paths.literal(folder))

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read a run's manifest (the latest by default) as one row per file."""
        return self.documents(run_id).select(RUN, F.inline("files"))

    def read_all(self) -> DataFrame:
        """Read the manifest entries of all runs."""
        roots = (
            dict.fromkeys(paths.list_child_names(self.spark, self.path), self.path)
            | self._folders.displaced()
        )
        folders = [
            f"{root}/{name}"
            for name, root in roots.items()
            if name.startswith(_RUN_PREFIX)
        ]
        documents_df = reader(self.spark, DOCUMENT, "json").load(
            [*map(paths.literal, folders)]
        )
        return documents_df.select(RUN, F.inline("files"))

    def committed_at(self, run_id: str) -> int | None:
        """Return the last commit time of a run's manifest, or None if it was never committed."""
        return paths.committed_at(self.spark, f"{self.path}/{_manifest_name(run_id)}")

    @property
    def _folders(self) -> StagedFolderStore:
        return StagedFolderStore(self.spark, self.path)


def _manifest_name(run_id: str | None) -> str:
    return (
        "latest"
        if run_id is None
        else _RUN_PREFIX + paths.escape_partition_value(run_id)
    )
