"""Shared helpers for starting streaming jobs and writing each micro-batch to a table exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterforge.scale.checkpoints import new_scratch_path
from rosterforge.sinks.upsert_table import MergeFunction, UpsertTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. `read` returns the current contents of its output table.

    The checkpoint is stored in `folder` next to the table, so recreating the job with the same folder resumes it.
    """

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all input available since the last checkpoint, then stop and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def _start(self, **trigger) -> StreamingQuery:
        return self.writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )


@dataclass(frozen=True)
class PollingJob:
    """A polling alternative to `StreamJob` for input that no Spark streaming source supports.

    Each `step` compares the input with the stored tables and processes the difference, so no checkpoint is needed.
    """

    spark: SparkSession
    step: Callable[[], object]
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that calls `step` at the given interval."""
        rate_df = self.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        writer = rate_df.writeStream.foreachBatch(lambda *_: self.step()).trigger(
            processingTime=interval
        )
        return writer.start(checkpointLocation=new_scratch_path(self.spark, "clock"))

    def catch_up(self) -> DataFrame:
        """Call `step` once and return the output table."""
        self.step()
        return self.read()


def batch_name(batch_id: int) -> str:
    """Return the batch's idempotency key, which tables use to skip replayed batches."""
    return f"batch_{batch_id}"


def upsert_stream(
    df: DataFrame, folder: str, merge: MergeFunction, merge_each_batch: bool = False
) -> StreamJob:
    """Upsert a stream into the table at `folder/table`.

    A streaming aggregation emits each key once per batch; any other stream requires `merge_each_batch`.
    """
    table = UpsertTable(df.sparkSession, f"{folder}/table", df.schema, merge)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(
            batch_name(batch_id), merge(batch_df) if merge_each_batch else batch_df
        ):
            # Force evaluation: Spark commits aggregation state only for a fully computed batch.
            batch_df.write.format("noop").save(mode="append")

    return StreamJob(
        df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        table.read,
    )
