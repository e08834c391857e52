"""Start, checkpoint and monitor a group of streaming queries."""

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonearm.session import STREAM_SETTINGS, default_settings
from tonearm.storage.appends import ParquetFolder
from tonearm.storage.files import join

_POLL_SECONDS = 0.05


class StreamGroup:
    """A context manager for streaming queries that share a lifecycle.

        with StreamGroup(checkpoint_dir) as streams:
            bronze.ingest(streams, topics, bronze_folder)

    Exiting the block waits for the queries to terminate. Without an `interval`, they process all
    available input and stop. With one, such as "1 minute", they run until `stop` is called. If a
    query fails, the others are stopped and its exception is raised. Each query checkpoints to a
    subdirectory of `checkpoint_dir` named after it, from which later runs resume.
    """

    def __init__(self, checkpoint_dir: str, interval: str | None = None):
        self.checkpoints = checkpoint_dir
        self.queries: dict[str, StreamingQuery] = {}
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def __enter__(self) -> "StreamGroup":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._wait()
        finally:
            self.stop()

    def append(self, name: str, df: DataFrame, path: str) -> ParquetFolder:
        """Append a stream to a Parquet directory with exactly-once semantics."""
        spark = df.sparkSession
        self._start(name, spark, df.writeStream.format("parquet").option("path", path))
        return ParquetFolder(spark, path, df.schema)

    def for_each_batch(
        self, name: str, df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `batch_fn(batch_df, batch_id)` per batch. The last one is replayed after a crash."""
        self._start(name, df.sparkSession, df.writeStream.foreachBatch(batch_fn))

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def _start(self, name: str, spark: SparkSession, writer: DataStreamWriter) -> None:
        if name in self.queries:
            raise ValueError(f"The group already has a stream named {name}")
        writer = writer.trigger(**self._trigger).queryName(
            f"{name} {uuid.uuid4().hex[:8]}"
        )
        # A query keeps a copy of the session configuration it was started with.
        with default_settings(spark, STREAM_SETTINGS):
            self.queries[name] = writer.start(
                checkpointLocation=join(self.checkpoints, name)
            )

    def _wait(self) -> None:
        active_queries = list(self.queries.values())
        while active_queries:
            # Poll in Python instead of blocking in the JVM so that interrupts propagate cleanly.
            time.sleep(_POLL_SECONDS)
            for query in [query for query in active_queries if not query.isActive]:
                active_queries.remove(query)
                # Raises the query's exception if it failed.
                query.awaitTermination()
