"""Event-time pattern detection: sessionization, burst detection and interval joins.

A late event can change arbitrarily old results, but only those close to its own event time. These
jobs therefore partition results by date, and each batch reads and rewrites only the affected dates.
Each job writes to the `table` subdirectory, and its output always matches a full batch recompute.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    sequence,
)

from tonearm.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    floor_div,
    saturating_add,
    storage_date,
)
from tonearm.operators.joins import lookup_join
from tonearm.operators.timelines import merge_intervals, trailing_counts
from tonearm.plans.events import is_from_source, filter_not_null, union_by_source
from tonearm.schemas import AUTH, LISTEN, PAGE_VIEW, PLAY_PAGE
from tonearm.sources.tables import Bronze
from tonearm.storage.appends import KeyedFolder
from tonearm.storage.files import join
from tonearm.storage.scratch import cached
from tonearm.storage.versions import VersionedTable, partition_values
from tonearm.streaming.group import StreamGroup
from tonearm.streaming.upserts import (
    Transform,
    is_batch_applied,
    get_sharded_table,
    build_batch_progress,
    upsert,
)

VISIT_GAP_MS = 30 * MINUTE_MS
ALERT_SPAN_MS = 10 * MINUTE_MS
ALERT_FAILURES = 5
MATCH_TOLERANCE_MS = 5 * SECOND_MS

_REQUEST_KEY = ("sessionId", "itemInSession")


def visits(streams: StreamGroup, bronze: Bronze, folder: str) -> VersionedTable:
    """Sessionize each user's page views into visits, splitting on gaps of more than 30 minutes.

    The visits table is the only state: a late page view extends a visit or merges two. Visits are
    partitioned by start and end date, so they can be found regardless of duration.
    """

    def build_partial_visits(views: DataFrame) -> DataFrame:
        buckets = views.groupBy(
            "userId", floor_div("ts", VISIT_GAP_MS).alias("slot")
        ).agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("page_views"),
            count_if(col("page") == PLAY_PAGE).alias("plays"),
        )
        return buckets.drop("slot")

    def merge_visits(partial_visits: DataFrame) -> DataFrame:
        aggs = [F.sum(name).alias(name) for name in ("page_views", "plays")]
        date_range = concat_ws("_", storage_date("start_ts"), storage_date("end_ts"))
        return merge_intervals(
            partial_visits, ["userId"], VISIT_GAP_MS, aggs
        ).withColumn("shard", date_range)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(table, batch_id):
            return
        if not table.folders():
            table.overwrite(
                merge_visits(build_partial_visits(batch_df)),
                progress=build_batch_progress(table, batch_id),
            )
            return
        with cached(build_partial_visits(batch_df)) as updates:
            dates = _get_affected_dates(updates)
            affected = [
                shard
                for shard in table.current().folders
                if _covers_any_date(shard, dates)
            ]
            candidates, unchanged = table.split(affected, updates, ["userId"])
            combined = candidates.drop("shard").unionByName(updates)
            table.overwrite(
                merge_visits(combined),
                affected,
                build_batch_progress(table, batch_id),
                unchanged=unchanged,
            )

    views = filter_not_null(bronze.stream(PAGE_VIEW), "userId", "ts").select(
        "userId", "ts", "page"
    )
    table = get_sharded_table(merge_visits(build_partial_visits(views)), folder)
    streams.for_each_batch("visits", views, process_batch)
    return table


def _get_affected_dates(partial_visits: DataFrame) -> list[date]:
    bounds = [
        saturating_add("start_ts", -VISIT_GAP_MS),
        saturating_add("end_ts", VISIT_GAP_MS),
    ]
    return partition_values(partial_visits, explode(array(*map(storage_date, bounds))))


def _covers_any_date(shard: str, dates: Sequence[date]) -> bool:
    start_date, end_date = map(date.fromisoformat, shard.split("_"))
    return any(start_date <= day <= end_date for day in dates)


def _track_pattern(
    streams: StreamGroup,
    job_name: str,
    events: DataFrame,
    folder: str,
    keys: Sequence[str],
    window_ms: int,
    detect_fn: Transform,
    merge_fn: Transform,
) -> VersionedTable:
    """Upsert the results of `detect_fn` over distinct events that share `keys` within `window_ms`.

    Events are persisted in the `events` subdirectory, and each batch is evaluated together with
    the stored events in its time window. Results at the window boundary can be less complete than
    the existing ones, so `merge_fn` must keep the more complete of the two.
    """
    spark = events.sparkSession
    event_store = KeyedFolder(
        spark, join(folder, "events"), events.schema, events.columns, "ts"
    )
    table = get_sharded_table(detect_fn(events), folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if event_store.is_empty():
            event_store.insert_unseen(batch_df.distinct())
            upsert(table, detect_fn(event_store.read()), merge_fn, batch_id)
            return
        with cached(event_store.read_near(batch_df, keys, window_ms)) as candidates:
            upsert(
                table,
                detect_fn(candidates.unionByName(batch_df).distinct()),
                merge_fn,
                batch_id,
                keys,
            )
            event_store.insert_unseen(batch_df.distinct(), candidates)

    streams.for_each_batch(job_name, events, process_batch)
    return table


def login_alerts(streams: StreamGroup, bronze: Bronze, folder: str) -> VersionedTable:
    """Record an alert for each failed login that is at least the user's fifth in ten minutes."""

    def detect_alerts(failures: DataFrame) -> DataFrame:
        failure_counts = trailing_counts(
            failures, ["userId"], ALERT_SPAN_MS, "failures"
        )
        alerts = failure_counts.filter(col("failures") >= ALERT_FAILURES)
        return alerts.withColumn("shard", storage_date())

    def merge_alerts(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy("userId", "ts", "shard").agg(
            F.max("failures").alias("failures")
        )

    logins = filter_not_null(bronze.stream(AUTH), "userId", "ts")
    failures = logins.filter(~col("success")).select("userId", "ts")
    return _track_pattern(
        streams,
        "login_alerts",
        failures,
        folder,
        ["userId"],
        ALERT_SPAN_MS,
        detect_alerts,
        merge_alerts,
    )


def listen_requests(
    streams: StreamGroup, bronze: Bronze, folder: str
) -> VersionedTable:
    """Join each listen to the play requests for the same session item within five seconds.

    An unmatched listen is stored with a null `view_ts` until its request arrives.
    """
    event_cols = [*_REQUEST_KEY, "ts"]
    plays = bronze.stream(PAGE_VIEW).filter(col("page") == PLAY_PAGE)
    events = union_by_source(
        listens=bronze.stream(LISTEN).select(*event_cols),
        requests=plays.select(*event_cols, "status"),
    )
    return _track_pattern(
        streams,
        "listen_requests",
        filter_not_null(events, *event_cols),
        folder,
        _REQUEST_KEY,
        MATCH_TOLERANCE_MS,
        _match_listens,
        _prefer_matches,
    )


def _match_listens(events: DataFrame) -> DataFrame:
    """Left join listens to requests, bucketing by time to avoid pairing distant events."""
    bucket_ms = MINUTE_MS
    min_ts, max_ts = (
        saturating_add("view_ts", sign * MATCH_TOLERANCE_MS) for sign in (-1, 1)
    )
    listens = events.filter(is_from_source("listens")).select(
        *_REQUEST_KEY,
        col("ts").alias("listen_ts"),
        floor_div("ts", bucket_ms).alias("slot")
    )
    requests = (
        events.filter(is_from_source("requests"))
        .select(*_REQUEST_KEY, col("ts").alias("view_ts"), "status")
        .withColumn(
            "slot",
            explode(
                sequence(floor_div(min_ts, bucket_ms), floor_div(max_ts, bucket_ms))
            ),
        )
    )
    is_within_tolerance = col("listen_ts").between(min_ts, max_ts)
    matches = lookup_join(
        listens, requests, [*_REQUEST_KEY, "slot"], "left", is_within_tolerance
    )
    return matches.drop("slot").withColumn("shard", storage_date("listen_ts"))


def _prefer_matches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and drop the unmatched row of any listen that also has a match."""
    rows = rows.distinct()
    matched = filter_not_null(rows, "view_ts")
    unmatched = rows.filter(col("view_ts").isNull())
    return matched.unionByName(
        lookup_join(unmatched, matched, [*_REQUEST_KEY, "listen_ts"], "left_anti")
    )
