"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from rosterforge import paths
from rosterforge.errors import ConfigError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise ConfigError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="rosterforge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` and truncate its lineage with a reliable checkpoint in the shared directory."""
    spark = df.sparkSession
    shared_dir = shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir is None or not paths.to_absolute_path(
        spark, checkpoint_dir
    ).startswith(paths.to_absolute_path(spark, shared_dir)):
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet, which is smaller than a checkpoint and supports column pruning.

    The upstream shuffle files are not needed after the write, so Spark deletes them immediately instead of
    waiting for garbage collection.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, prefix)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(paths.literal(path))
