"""Song and artist rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    posexplode,
    sort_array,
    struct,
)

from tonearm.functions.clock import week_start
from tonearm.operators.ranking import most_frequent, top_per_key
from tonearm.plans.events import get_dated_user_events, filter_not_null
from tonearm.schemas import PAID, SONG_KEY
from tonearm.storage.scratch import materialize


def top_titles(listens: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank the most played titles from 1, regardless of artist, breaking ties by title."""
    top_entries = (
        filter_not_null(listens, "userId", "sessionId", "song")
        .groupBy("song")
        .agg(count("*").alias("play_count"))
        .select(struct(-col("play_count"), "song", "play_count").alias("entry"))
        .orderBy("entry")
        .limit(top_n)
    )
    chart = top_entries.agg(sort_array(collect_list("entry")).alias("entries"))
    return chart.select(posexplode("entries").alias("index", "entry")).select(
        (col("index") + 1).alias("chart_position"), "entry.song", "entry.play_count"
    )


def _chart_sort_order() -> Column:
    """Return the chart sort key: play count descending, then song key."""
    return struct((-col("play_count")).alias("fewer_plays"), *SONG_KEY)


def weekly_chart(listens: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's most played songs, with their overall rank in the previous week.

    To avoid a full sort of each week, the previous rank is computed as a distributed count of the
    songs that ranked at least as high. Distinct listeners are counted in a second pass, for
    charted songs only.
    """
    song_week_key = ["week_start", *SONG_KEY]
    valid_listens = filter_not_null(
        get_dated_user_events(listens), "sessionId", *SONG_KEY
    )
    valid_listens = valid_listens.select(
        week_start("event_date").alias("week_start"), *SONG_KEY, "userId"
    )
    play_counts = materialize(
        valid_listens.groupBy(*song_week_key).agg(count("*").alias("play_count")),
        "plays",
    )
    chart = materialize(
        top_per_key(
            play_counts, ["week_start"], [_chart_sort_order()], top_n, "chart_position"
        ),
        "chart",
    )
    # The DataFrames broadcast below have at most `top_n` rows per calendar week.
    chart_keys = broadcast(chart.select(*song_week_key))
    listener_counts = (
        valid_listens.join(chart_keys, song_week_key, "left_semi")
        .groupBy(*song_week_key)
        .agg(count_distinct("userId").alias("listeners"))
    )
    prev_keys = chart_keys.withColumn("week_start", date_sub("week_start", 7))
    prev_entries = play_counts.join(prev_keys, song_week_key).select(
        "week_start", _chart_sort_order().alias("standing")
    )
    next_week = date_add("week_start", 7).alias("week_start")
    prev_ranks = (
        play_counts.join(broadcast(prev_entries), "week_start")
        .filter(_chart_sort_order() <= col("standing"))
        .groupBy(next_week, "standing.song", "standing.artist")
        .agg(count("*").cast("int").alias("previous_position"))
    )
    entries = chart.join(listener_counts, song_week_key).join(
        prev_ranks, song_week_key, "left"
    )
    return entries.select(
        "week_start",
        "chart_position",
        *SONG_KEY,
        "play_count",
        "listeners",
        "previous_position"
    )


def artist_summary(listens: DataFrame) -> DataFrame:
    """Aggregate plays, listeners, songs, listening time, paid share and top song per artist."""
    listens = filter_not_null(listens, "userId", "artist")
    listen_stats = listens.groupBy("artist").agg(
        count("*").alias("plays"),
        count_distinct("userId").alias("listeners"),
        F.sum("duration").alias("listening_seconds"),
        (count_if(col("level") == PAID) / count("*")).alias("paid_share"),
    )
    song_stats = (
        listens.groupBy(*SONG_KEY)
        .agg(count("*").alias("plays"))
        .groupBy("artist")
        .agg(
            count("song").alias("songs"),
            most_frequent("song", "plays").alias("top_song"),
        )
    )
    return listen_stats.join(song_stats, "artist").select(
        "artist",
        "plays",
        "listeners",
        "songs",
        "listening_seconds",
        "paid_share",
        "top_song",
    )
