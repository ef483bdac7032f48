"""Storage for each run's feed configuration, which makes the warehouse self-describing."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from rosterforge import paths
from rosterforge.config import FeedConfig, FeedSpec
from rosterforge.errors import ConfigError


@dataclass(frozen=True)
class ConfigStore:
    """Stores feed configurations as one JSON file per run."""

    spark: SparkSession
    path: str

    def write(self, run_id: str, config: FeedConfig) -> None:
        """Write a run's configuration, overwriting any existing one."""
        paths.write_text(
            self.spark, self._file(run_id), json.dumps(asdict(config), indent=2)
        )

    def read(self, run_id: str) -> FeedConfig | None:
        """Return a run's configuration, or None if none is stored."""
        text = paths.read_text(self.spark, self._file(run_id))
        if not text:
            return None
        raw_config = json.loads(text, object_hook=_lists_to_tuples)
        return FeedConfig(
            **raw_config
            | {"feeds": tuple(FeedSpec(**feed) for feed in raw_config["feeds"])}
        )

    def latest(self) -> FeedConfig:
        """Return the configuration for the highest run ID."""
        names = paths.list_child_names(self.spark, self.path)
        run_ids = [
            paths.unescape_partition_value(name.removesuffix(".json")) for name in names
        ]
        config = self.read(max(run_ids)) if run_ids else None
        if config is None:
            raise ConfigError(
                f"No load has stored its feed configuration in {self.path}"
            )
        return config

    def committed_at(self, run_id: str) -> int | None:
        """Return the modification time of a run's configuration, or None if none is stored."""
        return paths.modified_at(self.spark, self._file(run_id))

    def _file(self, run_id: str) -> str:
        return f"{self.path}/{paths.escape_partition_value(run_id)}.json"


def _lists_to_tuples(members: dict) -> dict:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in members.items()
    }
