"""Input tables for the built-in queries, read from a folder of Parquet tables or from a warehouse."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge import paths, schemas
from rosterforge.config import FeedConfig, FeedSpec
from rosterforge.errors import ConfigError
from rosterforge.scale.joins import union_by_name
from rosterforge.sinks.formats import reader, stream_reader
from rosterforge.sinks.run_table import RunTable
from rosterforge.sinks.warehouse import Warehouse
from rosterforge.sources.delivery import Delivery

MAX_CONFIG_ROWS = 50_000

TABLE_SCHEMAS = {
    "feed_specs": schemas.FEED_SPECS,
    "column_mappings": schemas.COLUMN_MAPPINGS,
    "relationship_codes": schemas.RELATIONSHIP_CODES,
    "landed_files": schemas.LANDED_FILES,
    "expected_files": schemas.EXPECTED_FILES,
    "raw_staging": schemas.BRONZE,
    "raw_staging_payload": schemas.PAYLOAD,
    "manifest_entries": schemas.MANIFEST,
    "match_reviews": schemas.MATCH_REVIEWS,
}


@dataclass
class InputTables:
    """Reader for the feed configuration, the pending delivery and the tables from previous runs.

    Each table is a Parquet file or folder named `<table>.parquet`; only those in use need to exist.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table using its schema from `TABLE_SCHEMAS`."""
        return reader(self.spark, TABLE_SCHEMAS[name]).load(
            f"{paths.literal(self.folder)}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming file source."""
        # A streaming source accepts a single file only via a glob, so wrap the name in braces.
        pattern = f"{paths.literal(self.folder)}/{{{name}}}.parquet"
        return stream_reader(self.spark, TABLE_SCHEMAS[name]).load(pattern)

    @cached_property
    def bronze(self) -> DataFrame:
        """Raw rows from previous runs, including stored duplicates."""
        return self.read("raw_staging")

    @cached_property
    def payloads(self) -> DataFrame:
        """Payloads retained from previous runs."""
        return self.read("raw_staging_payload")

    @cached_property
    def delivery(self) -> Delivery:
        """The files pending ingestion."""
        return Delivery(self.read("landed_files"), self.read("expected_files"))

    @cached_property
    def config(self) -> FeedConfig:
        """The feed specs, column mappings and relationship codes."""
        return config_from_tables(
            *map(self.read, ("feed_specs", "column_mappings", "relationship_codes"))
        )


class WarehouseTables(InputTables):
    """`InputTables` backed by a warehouse's layers, manifests and latest run configuration."""

    def read(self, name: str) -> DataFrame:
        """Read a warehouse table by its input table name, falling back to Parquet tables in the same folder."""
        if name in self._layers:
            return self._layers[name].read().select(*TABLE_SCHEMAS[name].names)
        if name == "manifest_entries":
            return self.warehouse.manifests.read_all()
        if name == "column_mappings":
            mappings = [
                (feed.source_vendor, field, column)
                for feed in self.config.feeds
                for column, field in feed.columns.items()
            ]
            return self.spark.createDataFrame(mappings, schemas.COLUMN_MAPPINGS)
        return super().read(name)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return (
            self._layers[name].stream()
            if name in self._layers
            else super().stream(name)
        )

    @cached_property
    def config(self) -> FeedConfig:
        """The configuration used by the latest run."""
        return self.warehouse.configs.latest()

    @property
    def warehouse(self) -> Warehouse:
        """The underlying warehouse."""
        return Warehouse(self.spark, self.folder)

    @property
    def _layers(self) -> dict[str, RunTable]:
        return {
            "raw_staging": self.warehouse.bronze,
            "raw_staging_payload": self.warehouse.payloads,
        }


def open_tables(spark: SparkSession, folder: str | Path) -> InputTables:
    """Open a folder's tables, treating it as a warehouse if a load has stored its feed configuration there."""
    folder = str(folder)
    is_warehouse = paths.exists(spark, Warehouse(spark, folder).configs.path)
    return (
        WarehouseTables(spark, folder) if is_warehouse else InputTables(spark, folder)
    )


def config_from_tables(
    specs: DataFrame, mappings: DataFrame, codes: DataFrame
) -> FeedConfig:
    """Collect the configuration to the driver, with a row limit because every plan inlines it as literals."""
    tables = {"spec": specs, "mapping": mappings, "code": codes}
    combined = union_by_name(
        table.select(F.struct("*").alias(name)) for name, table in tables.items()
    )
    rows = combined.coalesce(1).take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ConfigError(
            f"The feed configuration has more than {MAX_CONFIG_ROWS} rows"
        )

    columns = defaultdict(dict)
    relationships = defaultdict(dict)
    for mapping in sorted(row.mapping for row in rows if row.mapping):
        columns[mapping.source_vendor][mapping.canonical_column] = mapping.source_column
    for code in sorted(row.code for row in rows if row.code):
        relationships[code.source_vendor][code.code] = code.relationship
    feeds = []
    for spec in sorted(
        (row.spec for row in rows if row.spec), key=lambda spec: spec.source_vendor
    ):
        internal_fields = tuple(
            name for name in spec.internal_fields or () if name is not None
        )
        settings = {
            **spec.asDict(),
            "internal_fields": internal_fields,
            "columns": columns[spec.source_vendor],
        }
        feeds.append(FeedSpec(**settings))
    return FeedConfig(tuple(feeds), dict(relationships))
