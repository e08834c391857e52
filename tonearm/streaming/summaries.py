"""Aggregations that accept arbitrarily late events and always match a full batch recompute.

A watermark cannot bound this state, so the output table serves as the state: each batch is
aggregated and merged into it. The batch ID is recorded in the same commit, which makes replays
idempotent. Each job writes to the `table` subdirectory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
)

from tonearm.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    floor_div,
    is_valid_timestamp,
    partition_week,
)
from tonearm.operators.joins import union_all
from tonearm.plans.events import filter_not_null
from tonearm.schemas import (
    AUTH,
    LISTEN,
    PAGE_VIEW,
    PAID,
    SONG_KEY,
    STATUS_CHANGE,
    USER_ATTRIBUTES,
)
from tonearm.sources.tables import Bronze
from tonearm.sources.topics import Topics, decode
from tonearm.storage.versions import VersionedTable
from tonearm.streaming.group import StreamGroup
from tonearm.streaming.upserts import LayeredTable, get_sharded_table, upsert

ERROR_WINDOW_MS = HOUR_MS
ERROR_SLIDE_MS = 15 * MINUTE_MS


def _aggregate_play_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SONG_KEY).agg(
        F.sum("play_count").alias("play_count"),
        F.sum("paid_play_count").alias("paid_play_count"),
        F.max("last_played_ts").alias("last_played_ts"),
    )


def _get_latest_user_records(rows: DataFrame) -> DataFrame:
    users = rows.groupBy("userId").agg(
        F.max(struct("updated_ts", *USER_ATTRIBUTES)).alias("latest"),
        bool_and("is_new").alias("is_new"),
    )
    attributes = [f"latest.{name}" for name in (*USER_ATTRIBUTES, "updated_ts")]
    return users.select("userId", *attributes, "is_new")


def read_song_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by `song_play_counts`."""
    return LayeredTable.existing(spark, folder, _aggregate_play_counts).read()


def read_current_users(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by `current_users`."""
    return LayeredTable.existing(spark, folder, _get_latest_user_records).read()


def song_play_counts(streams: StreamGroup, bronze: Bronze, folder: str) -> LayeredTable:
    """Maintain each song's all-time play count, paid play count and last played timestamp."""
    is_play = col("sessionId").isNotNull()
    listens = filter_not_null(bronze.stream(LISTEN), "userId").select(
        *SONG_KEY,
        is_play.cast("int").alias("play_count"),
        (is_play & col("level").eqNullSafe(PAID)).cast("int").alias("paid_play_count"),
        col("ts").alias("last_played_ts"),
    )
    table = LayeredTable.for_rows(
        _aggregate_play_counts(listens), folder, _aggregate_play_counts
    )
    streams.for_each_batch("song_play_counts", listens, table.absorb)
    return table


def page_error_windows(
    streams: StreamGroup, bronze: Bronze, folder: str
) -> VersionedTable:
    """Track requests, HTTP errors and error rate in one-hour windows sliding every 15 minutes."""
    count_cols = ["requests", "client_errors", "server_errors"]

    def sum_by_window(rows: DataFrame) -> DataFrame:
        totals = rows.groupBy("window_start").agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
        error_count = col("client_errors") + col("server_errors")
        return totals.withColumns(
            {
                "error_rate": error_count / col("requests"),
                "shard": partition_week(unix_millis("window_start")),
            }
        )

    def aggregate_views(views: DataFrame) -> DataFrame:
        # Pre-aggregate into 15-minute buckets so that only their totals are exploded into windows.
        buckets = views.groupBy(floor_div("ts", ERROR_SLIDE_MS).alias("quarter")).agg(
            count("*").alias("requests"),
            count_if(col("status").between(400, 499)).alias("client_errors"),
            count_if(col("status").between(500, 599)).alias("server_errors"),
        )
        window_starts = [
            timestamp_millis((col("quarter") - offset) * ERROR_SLIDE_MS)
            for offset in range(ERROR_WINDOW_MS // ERROR_SLIDE_MS)
        ]
        return sum_by_window(
            buckets.withColumn("window_start", explode(array(*window_starts)))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(
            table, aggregate_views(batch_df), sum_by_window, batch_id, ["window_start"]
        )

    views = bronze.stream(PAGE_VIEW).filter(is_valid_timestamp()).select("ts", "status")
    table = get_sharded_table(aggregate_views(views), folder)
    streams.for_each_batch("page_error_windows", views, process_batch)
    return table


def current_users(
    streams: StreamGroup, bronze: Bronze, topics: Topics, folder: str
) -> LayeredTable:
    """Maintain each user's attributes as of their latest login or plan change.

    The first run bootstraps the table from bronze, and `is_new` flags users added later from the
    topics. Records are ordered by event time, so a late event never overwrites a newer one.
    """
    kinds = (AUTH, STATUS_CHANGE)
    fields = ["userId", "ts", *USER_ATTRIBUTES]

    def to_user_records(events: DataFrame, is_new: bool) -> DataFrame:
        return filter_not_null(events, "userId", "ts").select(
            "userId",
            *USER_ATTRIBUTES,
            col("ts").alias("updated_ts"),
            lit(is_new).alias("is_new"),
        )

    user_history = to_user_records(
        union_all(bronze.read(kind) for kind in kinds), is_new=False
    )
    table = LayeredTable.for_rows(user_history, folder, _get_latest_user_records)
    if table.layers.current().number == 0:
        table.add(user_history, progress={})
    new_events = union_all(decode(topics.stream(kind), kind, fields) for kind in kinds)
    streams.for_each_batch(
        "current_users", to_user_records(new_events, is_new=True), table.absorb
    )
    return table
