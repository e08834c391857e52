"""Service outage detection and event loss metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    timestamp_millis,
    when,
    zeroifnull,
)

from tonearm.functions.clock import MINUTE_MS, event_date, floor_div, is_valid_timestamp
from tonearm.operators.joins import lookup_join, union_all
from tonearm.operators.ranking import most_frequent

OUTAGE_SLOT_MS = 15 * MINUTE_MS
RECOVERY_REQUESTS = 5
RECOVERY_SLOTS = 8
# Clients use a 32-bit request counter, so larger values indicate corruption, not a long session.
_MAX_ITEM_IN_SESSION = 2**31 - 1


def detect_outages(
    page_views: DataFrame, min_error_rate: float = 0.1, min_errors: int = 2
) -> DataFrame:
    """Detect outages and count the requests and affected users in their unhealthy slots.

    A 15-minute slot is unhealthy if its 5xx rate is at least `min_error_rate`. An outage ends after
    `RECOVERY_REQUESTS` requests in healthy slots, or `RECOVERY_SLOTS` consecutive slots without an
    unhealthy one. Outages with fewer than `min_errors` errors in total are discarded as noise.
    """
    views = page_views.filter(is_valid_timestamp()).withColumn(
        "slot", floor_div("ts", OUTAGE_SLOT_MS)
    )
    is_server_error = col("status").between(500, 599)
    error_count = col("server_errors")
    slots = (
        views.groupBy("slot")
        .agg(
            count("*").alias("requests"),
            count_if(is_server_error).alias("server_errors"),
        )
        .withColumn("is_bad", error_count / col("requests") >= min_error_rate)
    )
    outage_slots = _assign_outage_ids(slots).select(
        "slot", "outage", "requests", "server_errors"
    )
    affected_users = views.filter(is_server_error).select("slot", "userId").distinct()
    return (
        union_all(
            [
                outage_slots,
                lookup_join(
                    affected_users, outage_slots.select("slot", "outage"), ["slot"]
                ),
            ]
        )
        .groupBy("outage")
        .agg(
            timestamp_millis(F.min("slot") * OUTAGE_SLOT_MS).alias("outage_start"),
            timestamp_millis((F.max("slot") + 1) * OUTAGE_SLOT_MS).alias("outage_end"),
            F.sum("requests").alias("requests"),
            F.sum(error_count).alias("server_errors"),
            count_distinct("userId").alias("affected_users"),
        )
        .filter(error_count >= min_errors)
        .drop("outage")
    )


def _assign_outage_ids(slots: DataFrame) -> DataFrame:
    """Return the unhealthy slots with an `outage` ID.

    The unpartitioned window covers only unhealthy slots and the `RECOVERY_SLOTS` after each.
    """
    slot = col("slot")
    served_count = col("served")
    slot_window = Window.orderBy("slot")
    candidate_slots = explode(sequence(slot, slot + RECOVERY_SLOTS)).alias("slot")
    has_recovered = (slot - lag(slot).over(slot_window) > RECOVERY_SLOTS) | (
        served_count - lag(served_count).over(slot_window) >= RECOVERY_REQUESTS
    )
    healthy_requests = when(col("is_bad"), 0).otherwise(col("requests"))
    return (
        slots.join(slots.filter("is_bad").select(candidate_slots), "slot", "left_semi")
        .withColumn("served", F.sum(healthy_requests).over(slot_window))
        .filter("is_bad")
        .withColumn("recovered", has_recovered)
        .withColumn("outage", count_if("recovered").over(slot_window))
    )


def event_loss(page_views: DataFrame) -> DataFrame:
    """Count lost and duplicate page views per day. Offsets cannot reveal undelivered events.

    Clients number each session's requests from 0, so missing sequence numbers below the maximum
    count as `gaps`. A session is assigned to its most frequent event date, so one bad timestamp
    does not move it. Views with no session or sequence number (`unnumbered_views`) or an
    out-of-range number (`misnumbered_views`) are deduplicated and counted on their own date. They
    may account for gaps, so `lost_views` subtracts them to give a lower bound on the loss.
    """
    seq_num = col("itemInSession")
    views = page_views.withColumn("event_date", event_date())
    has_seq_num = col("sessionId").isNotNull() & seq_num.isNotNull()
    has_valid_seq_num = has_seq_num & seq_num.between(0, _MAX_ITEM_IN_SESSION)
    dates_by_session = (
        views.filter(has_valid_seq_num)
        .groupBy("sessionId", "event_date")
        .count()
        .groupBy("sessionId")
    )
    sessions = (
        views.filter(has_valid_seq_num)
        .groupBy("sessionId")
        .agg(
            count("*").alias("rows"),
            count_distinct(seq_num).alias("received"),
            (F.max(seq_num) + 1).alias("sent"),
        )
        .join(
            dates_by_session.agg(
                most_frequent("event_date", "count").alias("event_date")
            ),
            "sessionId",
        )
    )
    invalid_views = views.filter(~has_valid_seq_num).select(
        "event_date", "ts", "userId", "sessionId", seq_num, "page"
    )
    invalid_views = invalid_views.distinct().select(
        "event_date", has_seq_num.alias("has_number")
    )
    gap_count = col("sent") - col("received")
    lost_count = greatest(F.sum(gap_count) - count("has_number"), lit(0))
    return (
        union_all([sessions, invalid_views])
        .groupBy("event_date")
        .agg(
            count("sent").alias("sessions"),
            count_if(gap_count > 0).alias("incomplete_sessions"),
            zeroifnull(F.sum("received")).alias("received_views"),
            zeroifnull(F.sum(col("rows") - col("received"))).alias("repeated_views"),
            zeroifnull(F.sum(gap_count)).alias("gaps"),
            count_if(~col("has_number")).alias("unnumbered_views"),
            count_if("has_number").alias("misnumbered_views"),
            lost_count.alias("lost_views"),
            (lost_count / F.sum("sent")).alias("loss_rate"),
        )
    )
