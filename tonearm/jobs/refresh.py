"""Incrementally refresh the daily listen mart, rewriting only partitions with new listens.

Each version of the mart records the last processed offset of every topic partition. Counts and
offsets are committed atomically, so messages are not double-counted after a crash or a replay.
"""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from tonearm.operators.pruning import build_range_filter
from tonearm.plans.events import get_dated_user_events
from tonearm.schemas import LISTEN
from tonearm.sources.topics import decode
from tonearm.storage.versions import VersionedTable

_USER_DAY_KEY = ("userId", "event_date")


def _count_daily_listens(listens: DataFrame, refreshed: bool) -> DataFrame:
    counts = (
        get_dated_user_events(listens)
        .groupBy(*_USER_DAY_KEY)
        .agg(count("sessionId").alias("listen_count"))
    )
    return counts.withColumn("refreshed", lit(refreshed))


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*_USER_DAY_KEY).agg(
        F.sum("listen_count").alias("listen_count")
    )
    return totals.withColumn("refreshed", lit(True))


def write_daily_listens(listens: DataFrame, path: str) -> VersionedTable:
    """Write daily per-user counts of listens with a session ID, partitioned by `event_date`."""
    counts = _count_daily_listens(listens, refreshed=False)
    mart = VersionedTable(listens.sparkSession, path, counts.schema, "event_date")
    if mart.current().progress:
        # A newer history may overlap with the topic's messages, which would be double-counted.
        raise FileExistsError(
            f"The mart in {path} has been refreshed; rebuild it in a new folder"
        )
    mart.overwrite(counts)
    return mart


def refresh_daily_listens(messages: DataFrame, path: str) -> list[date]:
    """Merge new messages from the listen topic into the mart and return the rewritten dates.

    `messages` may start at or before the last refresh, but must have no gaps after it: within a
    partition, every offset below the committed offset is treated as already processed.
    """
    mart = VersionedTable(messages.sparkSession, path)
    committed_offsets = mart.current().progress
    offsets_df = messages.groupBy("partition_id").agg(
        F.min("msg_offset"), F.max("msg_offset")
    )
    pending_ranges = [
        (partition, committed_offsets.get(str(partition), start - 1) + 1, end)
        for partition, start, end in offsets_df.collect()
    ]
    pending_ranges = [
        (partition, start, end)
        for partition, start, end in pending_ranges
        if start <= end
    ]
    if not pending_ranges:
        return []
    listens = decode(
        _filter_by_offset_ranges(messages, pending_ranges),
        LISTEN,
        ["userId", "sessionId", "ts"],
    )
    updated_offsets = committed_offsets | {
        str(partition): end for partition, _, end in pending_ranges
    }
    return sorted(
        mart.merge(
            _count_daily_listens(listens, refreshed=True),
            _sum_daily_counts,
            updated_offsets,
        )
    )


def _filter_by_offset_ranges(
    messages: DataFrame, ranges: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Filter messages to an inclusive offset range per partition.

    The upper bound excludes messages that arrived after the ranges were computed.
    """
    # One row per topic partition.
    offset_bounds = pa.table(
        list(zip(*ranges)), names=["partition_id", "first", "last"]
    )
    return (
        messages.filter(
            build_range_filter("msg_offset", [(start, end) for _, start, end in ranges])
        )
        .join(
            broadcast(messages.sparkSession.createDataFrame(offset_bounds)),
            "partition_id",
        )
        .filter(col("msg_offset").between(col("first"), col("last")))
    )
