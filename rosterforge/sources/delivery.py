"""A delivery: the landed and expected vendor files for one run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.config import FeedConfig
from rosterforge.scale.groups import repartition_for_compute
from rosterforge.schemas import BLOCK, FILE, FINGERPRINT, VENDOR
from rosterforge.sources.blocks import (
    BLOCK_RECORDS,
    add_fingerprint,
    read_blocks,
    repartition_blocks,
)
from rosterforge.sources.large_files import read_large_files
from rosterforge.sources.records import parse_blocks

# Maximum number of tasks that parse a file small enough to fit in a single column value.
_PARTS_PER_FILE = 16


@dataclass(frozen=True)
class Delivery:
    """`landed` holds files with their binary content; `expected` lists those to load, by file and vendor.

    Files too large to fit in a row are listed in `by_uri` instead, with their fingerprint and `uri`.
    """

    landed: DataFrame
    expected: DataFrame
    input_dir: str = "input"
    by_uri: DataFrame | None = None

    def fingerprints(self) -> DataFrame:
        """Return the size, modification time and SHA-256 of each expected file that landed."""
        files = add_fingerprint(self.landed).select(*FINGERPRINT.names)
        if self.by_uri is not None:
            files = files.unionByName(self.by_uri.drop("uri"))
        return files.join(self._wanted, [FILE, VENDOR])

    def blocks(self, config: FeedConfig) -> DataFrame:
        """Return the blocks of all landed files without repartitioning, which is enough for record counts."""
        blocks = read_blocks(self.landed, config)
        return (
            blocks
            if self.by_uri is None
            else blocks.unionByName(read_large_files(self.by_uri, config))
        )

    def expected_blocks(self, config: FeedConfig) -> DataFrame:
        """Return the blocks of the expected files, evenly partitioned. The join reuses the same shuffle."""
        join_keys = [FILE, VENDOR, "part"]
        salt = F.pmod(
            F.floor(F.col("first_row") / BLOCK_RECORDS), F.lit(_PARTS_PER_FILE)
        ).cast("int")
        salted_blocks = repartition_for_compute(
            read_blocks(self.landed, config).withColumn("part", salt), *join_keys
        )
        salted_expected = self._wanted.withColumn(
            "part", F.explode(F.lit(list(range(_PARTS_PER_FILE))))
        )
        blocks = salted_blocks.join(
            salted_expected.hint("shuffle_hash"), join_keys
        ).select(*BLOCK.names)
        if self.by_uri is None:
            return blocks
        large_files = self.by_uri.join(self._wanted, [FILE, VENDOR])
        return blocks.unionByName(
            repartition_blocks(read_large_files(large_files, config))
        )

    def records(self, config: FeedConfig) -> DataFrame:
        """Return the source records of all readable expected files."""
        return parse_blocks(
            self.expected_blocks(config).filter(F.col(VENDOR).isin(config.vendors())),
            config,
        )

    @property
    def _wanted(self) -> DataFrame:
        return self.expected.select(FILE, VENDOR).distinct()
