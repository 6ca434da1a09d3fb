"""Append and update stages used to compose the streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyweave.sources.filesystem import escape_glob
from tallyweave.sources.inputs import create_stream_reader

# The ``loaded_by`` value for RAW quotes appended by a streaming job.
STREAM_JOB = "stream"


class AppendStage:
    """Appends a stream to a Parquet table with exactly-once semantics, using Spark's file sink.

    The table can be read as a static DataFrame, or as the streaming source for the next stage.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        output: str,
        name: str,
        partition_by: Sequence[str] = (),
    ):
        self.path = f"{output}/{name}"
        self._rows = stream_df.select(
            *(c for c in stream_df.columns if c not in partition_by), *partition_by
        )
        self.writer = (
            self._rows.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .options(path=self.path, checkpointLocation=_checkpoint_path(output, name))
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed micro-batches."""
        reader = self._rows.sparkSession.read.schema(self._rows.schema)
        return reader.parquet(escape_glob(self.path))

    def arrivals(self) -> DataFrame:
        """Return the committed rows as a streaming DataFrame."""
        reader = create_stream_reader(self._rows.sparkSession, self._rows.schema)
        return reader.parquet(escape_glob(self.path))


class UpdateStage:
    """Calls ``process_batch(batch_df, tag)`` for each micro-batch of a stream.

    After a failure, Spark replays the last micro-batch with the same tag. Tables skip writes whose tag
    is already committed, so the replay is idempotent and applies only the missing writes.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        output: str,
        name: str,
        process_batch: Callable[[DataFrame, str], None],
    ):
        self.writer: DataStreamWriter = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch {batch_id}")
        ).option("checkpointLocation", _checkpoint_path(output, name))


def run_stages(*stages: AppendStage | UpdateStage) -> None:
    """Run independent stages concurrently until each has processed all available data."""
    queries = []
    try:
        for stage in stages:
            queries.append(stage.writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _checkpoint_path(output: str, name: str) -> str:
    return f"{output}/progress/{name}"
