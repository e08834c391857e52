"""Listening metrics by day, weekday, subscription level, location and period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    count,
    count_distinct,
    grouping_id,
    lit,
    weekday,
)

from tonearm.functions.clock import date_parts, event_date, event_hour
from tonearm.operators.joins import lookup_join
from tonearm.operators.ranking import most_frequent
from tonearm.plans.events import get_dated_user_events, filter_not_null
from tonearm.schemas import LOCATION_KEY


def daily_listens(listens: DataFrame) -> DataFrame:
    """Count listens per user and day, once each. Listens without a timestamp get a null date."""
    return (
        filter_not_null(listens, "userId")
        .groupBy("userId", event_date().alias("event_date"))
        .agg(
            count("*").alias("listen_count"),
            count("sessionId").alias("session_listen_count"),
        )
        .select(
            "userId", *date_parts("event_date"), "listen_count", "session_listen_count"
        )
    )


def listens_by_weekday(listens: DataFrame) -> DataFrame:
    """Aggregate listens, mean duration and time per user-day by ISO weekday (Monday is 1)."""
    user_days = count_distinct("userId", "event_date")
    return (
        get_dated_user_events(listens)
        .groupBy((weekday("event_date") + 1).alias("iso_weekday"))
        .agg(
            count("*").alias("listens"),
            avg("duration").alias("mean_listening_time"),
            (F.sum("duration") / user_days).alias("seconds_per_user_day"),
        )
    )


def listens_by_level(listens: DataFrame) -> DataFrame:
    """Aggregate distinct listeners and listening metrics by each event's subscription level."""
    user_count = count_distinct("userId")
    listen_count = count("*")
    return (
        filter_not_null(listens, "userId")
        .groupBy("level")
        .agg(
            user_count.alias("user_count"),
            listen_count.alias("listens"),
            (listen_count / user_count).alias("listens_per_user"),
            F.sum("duration").alias("listening_seconds"),
        )
    )


def listens_by_location(listens: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Aggregate listens, listeners and top artist per location, with coordinates where known."""
    listens = filter_not_null(listens, "userId")
    listener_counts = listens.groupBy(*LOCATION_KEY).agg(
        count_distinct("userId").alias("listeners")
    )
    play_stats = (
        listens.groupBy(*LOCATION_KEY, "artist")
        .agg(count("*").alias("plays"))
        .groupBy(*LOCATION_KEY)
        .agg(
            F.sum("plays").alias("listens"),
            most_frequent("artist", "plays").alias("top_artist"),
        )
    )
    locations = lookup_join(
        lookup_join(play_stats, listener_counts, LOCATION_KEY),
        dim_location,
        LOCATION_KEY,
        "left",
    )
    return locations.select(
        *LOCATION_KEY, "lon", "lat", "listens", "listeners", "top_artist"
    )


def time_rollup(listens: DataFrame) -> DataFrame:
    """Roll up listens, exact listener counts and duration by hour, day, month, year and overall.

    Listens are pre-aggregated to one row per user and hour before the rollup expands them to the
    five grains.
    """
    user_hours = (
        get_dated_user_events(listens)
        .groupBy("userId", "event_date", event_hour().alias("hour"))
        .agg(count("*").alias("listens"), F.sum("duration").alias("seconds"))
        .select("*", *date_parts("event_date"))
    )
    grains = lit(["hour", "day", "month", "year", "all"])
    period_cols = ["year", "month", "day", "hour"]
    return (
        user_hours.rollup(*period_cols)
        .agg(
            grains[bit_count(grouping_id())].alias("grain"),
            F.sum("listens").alias("listens"),
            count_distinct("userId").alias("listeners"),
            F.sum("seconds").alias("listening_seconds"),
        )
        .select("grain", *period_cols, "listens", "listeners", "listening_seconds")
    )
