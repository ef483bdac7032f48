"""A table partitioned by load run, so each run can be read or overwritten independently."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterforge import paths
from rosterforge.scale.joins import union_by_name
from rosterforge.schemas import RUN
from rosterforge.sinks.formats import (
    empty_dataframe,
    reader,
    stream_reader,
    unsorted_writes,
    writer,
)
from rosterforge.sinks.swaps import StagedFolderStore

# Below this many rows per file, opening a partition's files costs about as much as reading them.
SMALL_FILE_ROWS = 50_000
# Number of small files tolerated for each task and each partition before a full shuffle is worthwhile.
_SMALL_FILES_EACH = 4


@dataclass(frozen=True)
class RunTable:
    """A table under `path/load_run_id=.../`, subpartitioned by the string columns in `within_run`.

    If `order` is set, reading a run's files in name order yields rows in that sort order. Existing data
    stays readable until its replacement is complete (see `StagedFolderStore`), so new rows can be derived
    from it. A failed or interrupted job leaves each replaced folder entirely old or entirely new.
    """

    spark: SparkSession
    path: str
    initial_schema: StructType
    within_run: Sequence[str] = ()
    file_format: str = "parquet"
    order: Sequence[str] = ()

    @property
    def schema(self) -> StructType:
        """The table's stored schema, falling back to `initial_schema`."""
        schema_json = paths.read_text(self.spark, self._schema_file)
        return (
            StructType.fromJson(json.loads(schema_json))
            if schema_json
            else self.initial_schema
        )

    def create(self) -> None:
        """Create an empty table with the initial schema if it does not exist."""
        if not paths.exists(self.spark, self._schema_file):
            self.declare(self.initial_schema)

    def declare(self, schema: StructType) -> None:
        """Store the schema for all runs. Columns missing from a file are read as null."""
        paths.write_text(self.spark, self._schema_file, schema.json())

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read all runs, or one run without listing other runs' files. An unknown run returns no rows."""
        return self.read_runs(None if run_id is None else [run_id])

    def read_runs(self, run_ids: Sequence[str] | None) -> DataFrame:
        """Read the given runs, or all runs if `run_ids` is None."""
        schema = self.schema
        names = None if run_ids is None else {*map(run_folder, run_ids)}
        live_folders = (
            [self.path]
            if names is None
            else [f"{self.path}/{name}" for name in sorted(names)]
        )
        folders_by_root = {
            self.path: [
                folder for folder in live_folders if paths.exists(self.spark, folder)
            ]
        }
        for name, backup_dir in self._folders.displaced().items():
            if names is None or name.partition("/")[0] in names:
                folders_by_root.setdefault(backup_dir, []).append(
                    f"{backup_dir}/{name}"
                )
        dfs = [
            reader(self.spark, schema, self.file_format).load(
                [*map(paths.literal, folders)], basePath=root
            )
            for root, folders in folders_by_root.items()
            if folders
        ]
        return (
            self._as_written(union_by_name(dfs))
            if dfs
            else empty_dataframe(self.spark, schema)
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream of new files. Overwrites are not tracked; see `streaming.follow`."""
        self.create()
        # Micro-batches put partition columns last, in folder order, and bind to the stream's schema by
        # position. Spark only handles this itself if partitions exist when the stream starts.
        schema = self.schema
        data_fields = [field for field in schema if field.name not in self._partitions]
        read_schema = StructType(
            data_fields + [schema[name] for name in self._partitions]
        )
        source = stream_reader(self.spark, read_schema, self.file_format).option(
            "basePath", self.path
        )
        return self._as_written(source.load(paths.literal(self.path)))

    def run_ids(self) -> list[str]:
        """Return the sorted IDs of all runs that have a partition folder."""
        displaced_folders = (
            name.partition("/")[0] for name in self._folders.displaced()
        )
        return parse_run_ids(
            [*paths.list_child_names(self.spark, self.path), *displaced_folders]
        )

    def committed_at(self, run_id: str) -> int | None:
        """Return the commit time of the last full write that named this run, or None if there was none."""
        return paths.committed_at(self.spark, f"{self.path}/{run_folder(run_id)}")

    def version(self, run_id: str) -> str:
        """Return a short hash of a run's file names. Spark names files uniquely, so each write changes it."""
        folder = self._folders.locate(run_folder(run_id))
        if not paths.exists(self.spark, folder):
            return "none"
        files_df = self.spark.read.load(
            paths.literal(folder), "binaryFile", recursiveFileLookup=True
        )
        digest = files_df.select(
            F.bit_xor(F.xxhash64(F.substring_index("path", "/", -2)))
        ).first()[0]
        return hashlib.sha256(str(digest).encode()).hexdigest()[:12]

    def superseded(self) -> list[str]:
        """List the backup folders that readers no longer need, oldest first."""
        return self._folders.superseded()

    def append(self, df: DataFrame) -> None:
        """Append rows. An interrupted job may leave a partial append, so retries must skip stored rows."""

        def write_staged(staging_dir: str) -> list[str]:
            folders = self._write_gathered(df, staging_dir)
            names = {
                folder: paths.list_child_names(self.spark, f"{staging_dir}/{folder}")
                for folder in folders
            }
            return [f"{folder}/{name}" for folder in folders for name in names[folder]]

        self._folders.replace(write_staged)

    def replace_run(self, run_id: str, df: DataFrame) -> None:
        """Overwrite one run with `df`, which may be empty."""

        def write_staged(staging_dir: str) -> list[str]:
            self._writer(df, self.within_run).save(
                f"{staging_dir}/{run_folder(run_id)}"
            )
            return [run_folder(run_id)]

        self._folders.replace(write_staged)

    def replace_runs(self, df: DataFrame, source: DataFrame) -> DataFrame:
        """Write `df`, overwriting every run present in `source`, the table it was derived from.

        Vendors and runs that no longer have rows are cleared. The rows are written without rebalancing,
        then read back and returned.
        """
        existing_ids = self.run_ids()
        reprocessed_ids = (
            collect_run_ids(source.filter(F.col(RUN).isin(existing_ids)))
            if existing_ids
            else []
        )
        self.replace_listed_runs(df, reprocessed_ids)
        return self.read().filter(
            ~F.col(RUN).isin(sorted(set(existing_ids) - set(reprocessed_ids)))
        )

    def replace_listed_runs(self, df: DataFrame, run_ids: Sequence[str]) -> None:
        """Overwrite the runs present in `df`, and truncate any other runs listed in `run_ids`."""

        def write_staged(staging_dir: str) -> list[str]:
            self._writer(df, self._partitions).save(staging_dir)
            for run_id in run_ids:
                paths.write_text(
                    self.spark, f"{staging_dir}/{run_folder(run_id)}/_SUCCESS", ""
                )
            return self._partition_folders(staging_dir, [RUN])

        self._folders.replace(write_staged)

    def replace_partitions(self, df: DataFrame, from_files: bool = False) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Set `from_files` if `df` is read directly from files and is therefore cheap to count first. It is
        then shuffled only if the write would otherwise produce many small files.
        """
        write_staged = (
            self._write_in_place
            if from_files and self._is_gathered(df)
            else self._write_gathered
        )
        self._folders.replace(lambda staging_dir: write_staged(df, staging_dir))

    @property
    def _partitions(self) -> tuple[str, ...]:
        return (RUN, *self.within_run)

    @property
    def _schema_file(self) -> str:
        return f"{self.path}/_schema.json"

    @property
    def _folders(self) -> StagedFolderStore:
        return StagedFolderStore(self.spark, self.path)

    def _writer(
        self, df: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrameWriter:
        df = df.select(
            *(
                name
                for name in self.schema.names
                if name != RUN or RUN in partition_columns
            )
        )
        ordered_df = df.orderBy(*partition_columns, *self.order) if self.order else df
        return writer(ordered_df, self.file_format).partitionBy(*partition_columns)

    def _is_gathered(self, df: DataFrame) -> bool:
        """Check whether writing `df` without a shuffle would stay within the small file limit."""
        file_sizes_df = df.groupBy(
            F.spark_partition_id().alias("task"), *self._partitions
        ).count()
        task_and_partition_count = F.count_distinct("task") + F.count_distinct(
            F.struct(*self._partitions)
        )
        small_file_count = F.count_if(F.col("count") < SMALL_FILE_ROWS)
        return file_sizes_df.agg(
            small_file_count <= _SMALL_FILES_EACH * task_and_partition_count
        ).first()[0]

    def _write_in_place(self, df: DataFrame, staging_dir: str) -> list[str]:
        """Write `df` without rebalancing."""
        with unsorted_writes(df.sparkSession):
            self._writer(df, self._partitions).save(staging_dir)
        return self._partition_folders(staging_dir, self._partitions)

    def _write_gathered(self, df: DataFrame, staging_dir: str) -> list[str]:
        """Rebalance and write `df`, coalescing small partitions and splitting large ones across tasks."""
        rebalanced_df = df if self.order else df.hint("rebalance", *self._partitions)
        self._writer(rebalanced_df, self._partitions).save(staging_dir)
        return self._partition_folders(staging_dir, self._partitions)

    def _partition_folders(self, folder: str, columns: Sequence[str]) -> list[str]:
        column, *remaining_columns = columns
        names = [
            name
            for name in paths.list_child_names(self.spark, folder)
            if name.startswith(f"{column}=")
        ]
        if not remaining_columns:
            return names
        subfolders = {
            name: self._partition_folders(f"{folder}/{name}", remaining_columns)
            for name in names
        }
        return [
            f"{name}/{subfolder}" for name in names for subfolder in subfolders[name]
        ]

    def _as_written(self, df: DataFrame) -> DataFrame:
        # Spark writes empty strings to the null partition. Partition columns are never null here, so
        # convert nulls back to empty strings.
        restored_columns = {
            name: F.coalesce(name, F.lit("")) for name in self._partitions
        }
        return df.withColumns(restored_columns).select(*self.schema.names)


def run_folder(run_id: str) -> str:
    """Return the name of a run's partition folder."""
    return f"{RUN}={paths.escape_partition_value(run_id)}"


def parse_run_ids(folder_names: Sequence[str]) -> list[str]:
    """Parse sorted, distinct run IDs from `run_folder` names, ignoring any other names."""
    split_names = (name.partition("=") for name in folder_names)
    return sorted(
        {
            paths.unescape_partition_value(value)
            for column, _, value in split_names
            if column == RUN
        }
    )


def collect_run_ids(df: DataFrame) -> list[str]:
    """Collect the distinct run IDs in `df`. There is only one per load, so the result stays small."""
    return [run_id for (run_id,) in df.select(RUN).distinct().collect()]
