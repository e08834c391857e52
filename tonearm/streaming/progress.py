"""Per-batch progress logging for streaming queries."""

import logging

from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

logger = logging.getLogger(__name__)


class ProgressLog(StreamingQueryListener):
    """Log query start, progress and termination. Register with `spark.streams.addListener`."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        logger.info("%s: started as run %s", event.name, event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        logger.info(
            "%s: batch %d read %d rows in %d ms",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        logger.info(
            "run %s has %s", event.runId, "failed" if event.exception else "ended"
        )
