"""Metrics based on inferred playback time.

A listen event reports the song's duration, not how long it played. The next listen in the session
marks the end of playback, which is used to derive skips, concurrent streams and payable plays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    isnan,
    least,
    lit,
    min_by,
    nullif,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    xxhash64,
)

from tonearm.functions.clock import (
    DAY_SECONDS,
    SECOND_MS,
    epoch_second_to_date,
    event_date,
    floor_div,
    month_start,
    is_valid_timestamp,
)
from tonearm.operators.joins import lookup_join, union_all
from tonearm.operators.skew import Keys
from tonearm.operators.timelines import Direction, as_of_join, with_neighbour
from tonearm.plans.events import filter_not_null
from tonearm.schemas import LISTEN_ATTRIBUTES, LISTEN_KEY, PAID, SESSION_KEY, SONG_KEY
from tonearm.storage.scratch import materialize

# A song stopped within this many seconds of its end does not count as skipped.
SKIP_MARGIN_SECONDS = 5
PAYABLE_SECONDS = 30
LIKE_PAGE, DISLIKE_PAGE = "Like", "Dislike"
# Z-score for a two-sided 95% confidence interval.
_CONFIDENCE_Z_SCORE = 1.96


def build_playbacks(listens: DataFrame) -> DataFrame:
    """Deduplicate listens, including guest listens, and add `heard_seconds` and `skipped`.

    Among duplicates, the row that sorts first by its attributes is kept. Listens in a session are
    ordered by timestamp, then item number. The last one, and any listen without a session or valid
    timestamp, is assumed to play in full, with `skipped` null. Both columns are null if the
    duration is not positive or the playback time would exceed a day.
    """
    keyed_listens = listens.filter(coalesce(*LISTEN_KEY).isNotNull())
    in_session = (
        col("sessionId").isNotNull() & col("ts").isNotNull() & is_valid_timestamp()
    )
    # Listens outside a session are partitioned by key hash, so they are compared only with their
    # duplicates. In reverse order, the row to keep comes directly after the next listen's rows.
    descending_cols = [
        bitwise_not(name).alias(name) for name in ("ts", "itemInSession", "userId")
    ]
    timeline = keyed_listens.select(
        *LISTEN_KEY,
        *LISTEN_ATTRIBUTES,
        in_session.cast("int").alias("in_session"),
        when(in_session, col("sessionId"))
        .otherwise(xxhash64(*LISTEN_KEY))
        .alias("line"),
        struct(*descending_cols, "sessionId").alias("rewound"),
    )
    partition_keys = Keys.of(timeline, "in_session", "line")
    with_next_listen = with_neighbour(
        timeline, partition_keys, ["rewound", *LISTEN_ATTRIBUTES], Direction.BACKWARD
    )
    seconds_to_next = when(
        col("in_session") == 1, (col("neighbour.ts") - col("ts")) / SECOND_MS
    )
    duration = col("duration")
    heard_seconds = least(seconds_to_next, duration)
    has_valid_duration = (
        (duration > 0) & ~isnan(duration) & (heard_seconds <= DAY_SECONDS)
    )
    return with_next_listen.filter(
        ~col("rewound").eqNullSafe(col("neighbour.rewound"))
    ).select(
        *LISTEN_KEY,
        *LISTEN_ATTRIBUTES,
        when(has_valid_duration, heard_seconds).alias("heard_seconds"),
        when(
            has_valid_duration, seconds_to_next < duration - SKIP_MARGIN_SECONDS
        ).alias("skipped"),
    )


def skip_rates(playbacks: DataFrame) -> DataFrame:
    """Compute each song's skip rate and mean completion over plays with a known end."""
    completion = when(
        col("skipped").isNotNull(), col("heard_seconds") / col("duration")
    )
    known_end_count = count("skipped")
    skip_count = count_if("skipped")
    return (
        filter_not_null(playbacks, *SONG_KEY)
        .groupBy(*SONG_KEY)
        .agg(
            count("*").alias("plays"),
            known_end_count.alias("judged_plays"),
            skip_count.alias("skips"),
            try_divide(skip_count, known_end_count).alias("skip_rate"),
            avg(completion).alias("mean_completion"),
        )
    )


def concurrent_streams(playbacks: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent streams and when it was first reached.

    Concurrency is sampled at each whole second, so back-to-back songs never overlap. Streams are
    split at midnight and aggregated to a net change per second, so each day's running sum covers
    at most 86,400 rows and is independent of the previous day.
    """
    start = col("start")
    end = col("end")
    midnight = col("midnight")
    heard_ms = floor(col("heard_seconds") * SECOND_MS + 0.5)
    streams = (
        filter_not_null(playbacks, "heard_seconds")
        .filter(is_valid_timestamp())
        .withColumn("start", -floor_div(-col("ts"), SECOND_MS))
        .withColumn("end", -floor_div(-col("ts") - heard_ms, SECOND_MS))
        .filter(end > start)
        .withColumn("midnight", (floor_div(start, DAY_SECONDS) + 1) * DAY_SECONDS)
    )
    boundaries = [
        (start, 1),
        (when(end > midnight, midnight), 1),
        (nullif(end, midnight), -1),
    ]
    deltas = [
        struct(second.alias("second"), lit(delta).alias("change"))
        for second, delta in boundaries
    ]
    running_window = Window.partitionBy("event_date").orderBy("second")
    return (
        streams.select(inline(array(*deltas)))
        .filter(is_valid_timestamp(col("second") * SECOND_MS))
        .groupBy("second")
        .agg(
            F.sum("change").alias("change"),
            epoch_second_to_date("second").alias("event_date"),
        )
        .withColumn("playing", F.sum("change").over(running_window))
        .groupBy("event_date")
        .agg(
            F.max("playing").alias("peak_streams"),
            min_by("second", struct(-col("playing"), "second")).alias("peak_at"),
        )
        .withColumn("peak_at", timestamp_seconds("peak_at"))
    )


def royalty_shares(playbacks: DataFrame) -> DataFrame:
    """Compute each artist's pro rata and user-centric shares of monthly subscription revenue.

    A play is payable if it is on the paid plan and lasts at least thirty seconds. The pro rata
    model weights every such play equally. The user-centric model weights every listener equally,
    so one high-volume account cannot dominate. Plays without a valid timestamp are grouped under
    a null month.
    """
    payable_plays = filter_not_null(playbacks, "userId", "artist").filter(
        (col("level") == PAID) & (col("heard_seconds") >= PAYABLE_SECONDS)
    )
    month = month_start(event_date()).alias("month_start")
    play_counts = materialize(
        payable_plays.groupBy(month, "userId", "artist").agg(count("*").alias("plays")),
        "payable-plays",
    )
    user_totals = play_counts.groupBy("month_start", "userId").agg(
        F.sum("plays").alias("user_plays")
    )
    month_totals = user_totals.groupBy("month_start").agg(
        F.sum("user_plays").alias("month_plays"), count("*").alias("month_users")
    )
    artist_totals = (
        lookup_join(play_counts, user_totals, ["userId", "month_start"])
        .groupBy("month_start", "artist")
        .agg(
            F.sum("plays").alias("payable_plays"),
            count("*").alias("listeners"),
            F.sum(col("plays") / col("user_plays")).alias("subscriptions"),
        )
    )
    return lookup_join(artist_totals, month_totals, ["month_start"]).select(
        "month_start",
        "artist",
        "payable_plays",
        "listeners",
        (col("payable_plays") / col("month_plays")).alias("pro_rata_share"),
        (col("subscriptions") / col("month_users")).alias("user_centric_share"),
    )


def song_feedback(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """Count likes and dislikes per song.

    Votes do not identify a song, so each is attributed to the most recent song in its session.
    `approval` is the Wilson lower bound of the like rate, so ranking by it does not favour songs
    with very few votes.
    """
    session_ts_cols = [*SESSION_KEY, "ts"]
    votes = filter_not_null(page_views, *session_ts_cols).filter(
        col("page").isin(LIKE_PAGE, DISLIKE_PAGE)
    )
    song_starts = filter_not_null(listens, *session_ts_cols, *SONG_KEY).withColumn(
        "started", struct(*SONG_KEY)
    )
    attributed_votes = as_of_join(
        votes.select(*session_ts_cols, "page").distinct(),
        song_starts,
        Keys.of(union_all([votes, song_starts]), *SESSION_KEY),
        "started",
        {"playing": Direction.BACKWARD},
    )
    like_count = count_if(col("page") == LIKE_PAGE)
    return (
        filter_not_null(attributed_votes, "playing")
        .groupBy("playing.song", "playing.artist")
        .agg(
            like_count.alias("likes"),
            (count("*") - like_count).alias("dislikes"),
            _wilson_lower_bound(like_count, count("*")).alias("approval"),
        )
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z_squared = _CONFIDENCE_Z_SCORE**2
    margin = _CONFIDENCE_Z_SCORE * sqrt(
        successes / trials * (trials - successes) + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)
