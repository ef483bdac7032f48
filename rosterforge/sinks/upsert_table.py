"""A keyed Parquet table that applies each named upsert exactly once and stays readable during writes."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from rosterforge import paths
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.groups import first_per_group
from rosterforge.scale.joins import union_by_name
from rosterforge.schemas import RUN, extend_schema
from rosterforge.sinks.formats import empty_dataframe, reader, writer
from rosterforge.sinks.run_table import run_folder, parse_run_ids, collect_run_ids

CHANGE_NO = "change_no"

MergeFunction = Callable[[DataFrame], DataFrame]

_FOLDER = re.compile(r"(\d{9})-(snapshot|delta)-(.*)")


class _Change(NamedTuple):
    number: int
    is_snapshot: bool
    name: str
    folder: str


def keep_latest_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest change for each key."""
    return lambda df: first_per_group(df, keys, [F.desc(CHANGE_NO)])


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which each change is an immutable folder, visible once Spark commits it.

    A change is stored as a delta containing only its own rows, which readers combine using `merge`. Once
    `max_deltas` deltas accumulate, the next change is compacted with the whole table into a snapshot.
    `merge` receives rows with their `change_no` and returns one row per key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: MergeFunction
    max_deltas: int = 16

    def read(self) -> DataFrame:
        """Read the table as of its last committed change."""
        active_changes = _active_changes(self._changes())
        changes_df = self._rows(active_changes)
        return (
            self.merge(changes_df) if len(active_changes) > 1 else changes_df
        ).select(*self.schema.names)

    def applied(self) -> set[str]:
        """Return the names of all committed changes."""
        return {change.name for change in self._changes()}

    def upsert(self, name: str, df: DataFrame) -> bool:
        """Apply a change with at most one row per key. If already applied, do nothing and return False."""
        changes = self._changes()
        if any(change.name == name for change in changes):
            return False
        number = changes[-1].number + 1 if changes else 0
        active_changes = _active_changes(changes)
        df = df.select(*self.schema.names, F.lit(number).alias(CHANGE_NO))
        is_snapshot = (
            sum(not change.is_snapshot for change in active_changes) >= self.max_deltas
        )
        if is_snapshot and active_changes:
            df = self.merge(self._rows(active_changes).unionByName(df)).withColumn(
                CHANGE_NO, F.lit(number)
            )
        folder = f"{number:09d}-{'snapshot' if is_snapshot else 'delta'}-{paths.escape_partition_value(name)}"
        # The folder only exists if a previous attempt at this same change failed before committing.
        writer(df).save(f"{self.path}/{folder}", mode="overwrite")
        return True

    def superseded(self) -> list[str]:
        """List the folders whose Parquet files are no longer read and are eligible for cleanup."""
        changes = self._changes()
        return [
            change.folder
            for change in changes[: len(changes) - len(_active_changes(changes))]
        ]

    def _changes(self) -> list[_Change]:
        """List the committed changes in order."""
        matches = filter(
            None, map(_FOLDER.fullmatch, paths.list_child_names(self.spark, self.path))
        )
        candidates = sorted(
            _Change(
                int(number),
                kind == "snapshot",
                paths.unescape_partition_value(name),
                f"{self.path}/{folder}",
            )
            for folder, number, kind, name in (
                match.group(0, 1, 2, 3) for match in matches
            )
        )
        # The change number only advances after a commit, so few folders need an explicit commit check.
        attempts = Counter(change.number for change in candidates)
        known_committed = {
            number
            for number, count in attempts.items()
            if count == 1 and number + 1 in attempts
        }
        return [
            change
            for change in candidates
            if change.number in known_committed
            or paths.committed_at(self.spark, change.folder) is not None
        ]

    def _rows(self, changes: Sequence[_Change]) -> DataFrame:
        schema = extend_schema(self.schema, change_no=IntegerType())
        folders = [paths.literal(change.folder) for change in changes]
        return (
            reader(self.spark, schema).load(folders)
            if folders
            else empty_dataframe(self.spark, schema)
        )


@dataclass(frozen=True)
class UpsertTablePerRun:
    """One `UpsertTable` per run, so an upsert only reads and rewrites the affected runs."""

    spark: SparkSession
    path: str
    schema: StructType
    merge: MergeFunction

    def read(self) -> DataFrame:
        """Read all runs."""
        tables = map(
            self._table, parse_run_ids(paths.list_child_names(self.spark, self.path))
        )
        return union_by_name(
            [
                empty_dataframe(self.spark, self.schema),
                *(table.read() for table in tables),
            ]
        )

    def upsert(self, name: str, df: DataFrame) -> None:
        """Apply a change to each run present in `df`, skipping runs where it was already applied."""
        df = materialize(df)
        for run_id in collect_run_ids(df):
            self._table(run_id).upsert(name, df.filter(F.col(RUN) == run_id))

    def _table(self, run_id: str) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.path}/{run_folder(run_id)}", self.schema, self.merge
        )


def _active_changes(changes: list[_Change]) -> list[_Change]:
    """Return the latest snapshot and subsequent deltas, or all changes if there is no snapshot."""
    return changes[
        max((i for i, change in enumerate(changes) if change.is_snapshot), default=0) :
    ]
