"""Test playback report rules against hand-computed results."""

from datetime import date

from pyspark.sql.functions import unix_millis

from tests.builders import events, to_epoch_ms
from tests.compare import collect_sorted_rows
from tonearm.functions.clock import MAX_TIMESTAMP_MS
from tonearm.plans import playback
from tonearm.schemas import LISTEN, PAGE_VIEW

MIDNIGHT = to_epoch_ms("2026-01-02")


def make_playbacks(spark, *rows):
    """Build paid-tier playbacks from (user, seconds from midnight, artist, duration) tuples."""
    listens = [
        (user, user, MIDNIGHT + round(offset_s * 1000), *rest, "paid")
        for user, offset_s, *rest in rows
    ]
    columns = "userId sessionId ts artist duration level"
    return playback.build_playbacks(events(spark, LISTEN, columns, *listens))


def test_next_listen_ends_playback_but_duplicate_does_not(spark):
    listens = [(1, 0, "a", 100), (1, 0, None, 100), (1, 20, "b", 100), (1, 115, "c", 0)]
    actual = make_playbacks(spark, *listens, (1, 900, "d", 50))
    assert collect_sorted_rows(actual.select("artist", "heard_seconds", "skipped")) == [
        ("a", 20, True),
        ("b", 95, False),
        ("c", None, None),
        ("d", 50, None),
    ]


def test_concurrent_streams_span_midnight_and_exclude_end_second(spark):
    playbacks = make_playbacks(
        spark, (1, -60, "a", 90), (2, -10, "a", 10), (3, 30, "a", 5)
    )
    actual = playback.concurrent_streams(playbacks).withColumn(
        "peak_at", unix_millis("peak_at")
    )
    assert collect_sorted_rows(actual) == [
        (date(2026, 1, 1), 2, MIDNIGHT - 10_000),
        (date(2026, 1, 2), 1, MIDNIGHT),
    ]


def test_playback_deduplication_preserves_timestamp_ties_and_null_keys(spark):
    listens = [
        (1, 1, 1, 0, "second", 1e9),
        (1, 1, 0, 0, "first", 100),
        (1, 1, 0, 0, "first", 100),
        (None, 1, 2, 40_000, "of a guest", 100),
        (1, None, 3, 50_000, "no session", 100),
        (1, 1, 4, None, "no time", 100),
        (None, None, None, None, None, None),
    ]
    columns = "userId sessionId itemInSession ts song duration"
    actual = playback.build_playbacks(events(spark, LISTEN, columns, *listens))
    assert collect_sorted_rows(actual.select("song", "heard_seconds", "skipped")) == [
        ("first", 0, True),
        ("no session", 100, None),
        ("no time", 100, None),
        ("of a guest", 100, None),
        ("second", 40, True),
    ]


def test_session_with_subsecond_song_changes_counts_as_one_stream(spark):
    playbacks = make_playbacks(
        spark,
        *[(1, offset_s, "a", 100) for offset_s in (0, 10.5, 10.7, 11, 20.9, 21.001)],
    )
    assert collect_sorted_rows(
        playback.concurrent_streams(playbacks).select("peak_streams")
    ) == [(1,)]


def test_stream_end_is_clamped_to_max_timestamp(spark):
    last_second = (MAX_TIMESTAMP_MS - MIDNIGHT) // 1000
    actual = playback.concurrent_streams(
        make_playbacks(spark, (1, last_second, "a", 90))
    )
    assert collect_sorted_rows(actual.select("event_date")) == [(date.max,)]


def test_heavy_user_dominates_only_pro_rata_royalty_share(spark):
    heavy_user_listens = [(1, 60 * n, "a", 60) for n in range(3)]
    shares = playback.royalty_shares(
        make_playbacks(spark, *heavy_user_listens, (2, 0, "c", 60), (2, 29, "b", 60))
    )
    assert collect_sorted_rows(shares.drop("month_start")) == [
        ("a", 3, 1, 0.75, 0.5),
        ("b", 1, 1, 0.25, 0.5),
    ]


def test_votes_are_deduplicated_and_attributed_to_last_started_song(spark):
    listens = [(1, 1, 10, "first", "a"), (1, 1, 20, "second", "a")]
    votes = [(5, "Like"), (19, "Like"), (19, "Like"), (20, "Dislike"), (21, "Home")]
    actual = playback.song_feedback(
        events(spark, LISTEN, "userId sessionId ts song artist", *listens),
        events(
            spark,
            PAGE_VIEW,
            "userId sessionId ts page",
            *[(1, 1, *vote) for vote in votes],
        ),
    )
    assert collect_sorted_rows(actual.select("song", "likes", "dislikes")) == [
        ("first", 1, 0),
        ("second", 0, 1),
    ]
