"""Streaming jobs on the live topics that bound per-batch work by limiting allowed lateness.

An event is on time if it reaches the broker within one day before or after its event time. Other
events are written as full messages to the `untimely` side output. Each job's only state is its
date-partitioned output in the `table` subdirectory. A batch reads only the partitions for its own
event dates, so a partition is final once no more on-time events can arrive for it.

No watermark is used, because it would drop on-time events whenever topics, partitions or files are
read out of order. The results of these jobs do not depend on read order.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from tonearm.functions.clock import DAY_MS, event_date, is_valid_timestamp
from tonearm.operators.dedupe import least_per_key
from tonearm.operators.joins import union_all
from tonearm.plans.events import filter_not_null
from tonearm.plans.silver import with_calendar_fields
from tonearm.schemas import (
    AUTH,
    LISTEN,
    LISTEN_ATTRIBUTES,
    LISTEN_KEY,
    PAGE_VIEW,
    EventKind,
)
from tonearm.sources.topics import Topics, decode
from tonearm.storage.appends import KeyedFolder
from tonearm.storage.files import join
from tonearm.storage.versions import VersionedTable
from tonearm.streaming.group import StreamGroup
from tonearm.streaming.upserts import Transform, get_sharded_table, upsert

LATENESS_TOLERANCE_MS = DAY_MS


def _read_on_time_events(
    streams: StreamGroup,
    topics: Topics,
    kind: EventKind,
    fields: Sequence[str],
    job_name: str,
    folder: str,
) -> DataFrame:
    """Return `fields` of the on-time events and start streaming the rest to the side output."""
    messages = topics.stream(kind)
    lag_micros = unix_micros("arrived_at") - col("ts") * 1_000
    is_on_time = when(
        is_valid_timestamp(), F.abs(lag_micros) <= LATENESS_TOLERANCE_MS * 1_000
    ).otherwise(False)

    def decode_events(*extra_fields: str) -> DataFrame:
        columns = list(dict.fromkeys(["userId", "ts", *extra_fields]))
        return filter_not_null(
            decode(messages, kind, columns, keep=messages.columns), "userId", "ts"
        )

    rejected = decode_events().filter(~is_on_time)
    streams.append(
        f"{job_name}/untimely/{kind.table}",
        rejected,
        join(folder, "untimely", kind.table),
    )
    return decode_events(*fields).filter(is_on_time).select(*fields)


def _append_deduplicated(
    streams: StreamGroup,
    job_name: str,
    events: DataFrame,
    folder: str,
    keys: Sequence[str],
    transform_fn: Transform,
) -> KeyedFolder:
    """Transform each batch and append its new keys. `transform_fn` must return one row per key."""
    schema = transform_fn(events).schema
    table = KeyedFolder(
        events.sparkSession, join(folder, "table"), schema, keys, time="ts"
    )
    streams.for_each_batch(
        f"{job_name}/table", events, lambda df, _: table.insert_unseen(transform_fn(df))
    )
    return table


def dedupe_listens(streams: StreamGroup, topics: Topics, folder: str) -> KeyedFolder:
    """Append each on-time listen once, dropping duplicate deliveries."""
    job_name = "deduped_listens"
    fields = [*LISTEN_KEY, *LISTEN_ATTRIBUTES]
    listens = _read_on_time_events(streams, topics, LISTEN, fields, job_name, folder)
    deduplicate = partial(least_per_key, keys=LISTEN_KEY, order=LISTEN_ATTRIBUTES)
    return _append_deduplicated(
        streams, job_name, listens, folder, LISTEN_KEY, deduplicate
    )


def time_dimension(streams: StreamGroup, topics: Topics, folder: str) -> KeyedFolder:
    """Append a `dim_time`-style row per distinct `ts` of on-time logins, listens and page views."""
    job_name = "time_dimension"
    timestamps = union_all(
        _read_on_time_events(streams, topics, kind, ["ts"], job_name, folder)
        for kind in (AUTH, LISTEN, PAGE_VIEW)
    )
    return _append_deduplicated(
        streams,
        job_name,
        timestamps,
        folder,
        ["ts"],
        lambda df: with_calendar_fields(df.distinct()),
    )


def daily_listens(streams: StreamGroup, topics: Topics, folder: str) -> VersionedTable:
    """Maintain per-user daily counts of on-time listens with a session ID, including today's."""
    job_name = "daily_listens"
    listens = _read_on_time_events(
        streams, topics, LISTEN, ["userId", "sessionId", "ts"], job_name, folder
    )
    listen_count = col("sessionId").isNotNull().cast("long").alias("listen_count")
    listens = listens.select("userId", event_date().alias("event_date"), listen_count)

    def sum_daily_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("userId", "event_date").agg(
            F.sum("listen_count").alias("listen_count")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(
            table, sum_daily_counts(batch_df), sum_daily_counts, batch_id, ["userId"]
        )

    table = get_sharded_table(listens, folder, "event_date")
    streams.for_each_batch(f"{job_name}/table", listens, process_batch)
    return table
