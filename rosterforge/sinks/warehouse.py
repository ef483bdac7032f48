"""Table definitions and directory layout of the warehouse."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterforge import paths, schemas
from rosterforge.schemas import MEMBER, RUN, VENDOR
from rosterforge.sinks.configs import ConfigStore
from rosterforge.sinks.formats import reader, writer
from rosterforge.sinks.manifests import ManifestStore
from rosterforge.sinks.run_table import RunTable
from rosterforge.sinks.swaps import StagedFolderStore
from rosterforge.sinks.upsert_table import CHANGE_NO, UpsertTable

# Use a separate folder per format so the unified table never mixes file formats.
UNIFIED_FOLDERS = {"parquet": "unified", "csv": "unified_csv"}


class Layers(NamedTuple):
    """The stored ingestion layers, which must reconcile before any of them is published."""

    manifest: DataFrame
    bronze: DataFrame
    payloads: DataFrame
    silver: DataFrame


class Warehouse:
    """All tables stored under one root folder. The unified table is written as `parquet` or `csv`."""

    def __init__(self, spark: SparkSession, path: str, unified_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self.configs = ConfigStore(spark, f"{path}/feed_configs")
        self.manifests = ManifestStore(spark, f"{path}/manifests")
        self.bronze = self._table("bronze", schemas.BRONZE, within_run=[VENDOR])
        self.payloads = self._table("payloads", schemas.PAYLOAD, within_run=[VENDOR])
        self.silver = self._table("silver", schemas.SILVER, within_run=[VENDOR])
        self.unified = self._table(
            UNIFIED_FOLDERS[unified_format], schemas.UNIFIED, unified_format
        )
        self.rejection_report = self._table(
            "rejection_report", schemas.REJECTION_REPORT, "csv"
        )
        self.validations = self._table("validations", schemas.VALIDATION, "json")
        self.quarantine = self._table(
            "quarantine", schemas.QUARANTINE, "json", within_run=[VENDOR]
        )
        self.rosters = self._table(
            "rosters", schemas.ROSTER, "csv", order=["employer", "line_no"]
        )
        # A run is a full roster and touches nearly every member, so each merge writes a snapshot.
        self.members = UpsertTable(
            spark,
            f"{path}/members",
            schemas.MEMBER_MASTER,
            _get_latest_per_member,
            max_deltas=0,
        )

    def create_layers(self) -> None:
        """Create the bronze, payload and silver tables if they do not exist."""
        for layer in (self.bronze, self.payloads, self.silver):
            layer.create()

    def layers(self, run_id: str | None = None) -> Layers:
        """Read the layers for one run, or for all runs if `run_id` is None."""
        manifest = (
            self.manifests.read_all() if run_id is None else self.manifests.read(run_id)
        )
        return Layers(
            manifest,
            *(
                layer.read(run_id)
                for layer in (self.bronze, self.payloads, self.silver)
            ),
        )

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table that is not scoped to a run, then read it back."""

        def write(root: str) -> list[str]:
            writer(df).save(f"{root}/{name}")
            return [name]

        StagedFolderStore(self.spark, self.path).replace(write)
        return reader(self.spark, df.schema).load(paths.literal(f"{self.path}/{name}"))

    def _table(
        self, name: str, schema: StructType, file_format: str = "parquet", **options
    ) -> RunTable:
        return RunTable(
            self.spark,
            f"{self.path}/{name}",
            schema,
            file_format=file_format,
            **options,
        )


def _get_latest_per_member(members: DataFrame) -> DataFrame:
    """Return each member's full row from their latest run, with the minimum `first_run_id` across their rows."""
    # Each member has one row per change, so window partitions stay small.
    latest_first = Window.partitionBy(MEMBER).orderBy(F.desc(RUN), F.desc(CHANGE_NO))
    unbounded = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = members.withColumns(
        {
            "first_run_id": F.min("first_run_id").over(unbounded),
            "rank": F.row_number().over(latest_first),
        }
    )
    return ranked.filter(F.col("rank") == 1).drop("rank")
