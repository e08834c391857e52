"""Queries that run a streaming job over all available input and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonearm.queries.trial import create_scratch_lake
from tonearm.sources.tables import Bronze
from tonearm.sources.topics import ArchivedTopics, Topics
from tonearm.streaming import enrichment, patterns, summaries, timely
from tonearm.streaming.group import StreamGroup


def _run_stream_to_completion(job: Callable, *sources: Bronze | Topics) -> DataFrame:
    lake = create_scratch_lake(sources[0].spark)
    with StreamGroup(lake.checkpoints) as streams:
        table = job(streams, *sources, lake.live)
    return table.read().drop("shard")


def listen_dedupe_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Deduplicate on-time listens from the topic within each date partition."""
    return _run_stream_to_completion(
        timely.dedupe_listens, ArchivedTopics(spark, data_folder)
    )


def dim_time_bounded_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the time dimension from three live topics, deduplicating within each date partition."""
    return _run_stream_to_completion(
        timely.time_dimension, ArchivedTopics(spark, data_folder)
    )


def daily_listens_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count on-time listens from the topic per user and day."""
    return _run_stream_to_completion(
        timely.daily_listens, ArchivedTopics(spark, data_folder)
    )


def song_play_counts_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return all-time play counts per song, updated with each micro-batch."""
    return _run_stream_to_completion(
        summaries.song_play_counts, Bronze(spark, data_folder)
    )


def page_error_windows_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute HTTP error counts and rates over a one-hour sliding window."""
    return _run_stream_to_completion(
        summaries.page_error_windows, Bronze(spark, data_folder)
    )


def inactivity_sessions_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sessionize each user's page views, splitting on inactivity gaps of more than 30 minutes."""
    return _run_stream_to_completion(patterns.visits, Bronze(spark, data_folder))


def login_failure_alerts_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return failed logins that bring an account to five or more failures within ten minutes."""
    return _run_stream_to_completion(patterns.login_alerts, Bronze(spark, data_folder))


def listen_page_match_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Join listens to the page requests that started them, keeping unmatched listens."""
    return _run_stream_to_completion(
        patterns.listen_requests, Bronze(spark, data_folder)
    )


def dim_user_upsert(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert topic events into the stored history and return the latest record per user."""
    history = Bronze(spark, data_folder)
    topics = ArchivedTopics(spark, data_folder)
    return _run_stream_to_completion(summaries.current_users, history, topics)


def listen_enrichment_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Enrich live listens with known-user and known-song flags and historical play counts."""
    history = Bronze(spark, data_folder)
    topics = ArchivedTopics(spark, data_folder)
    return _run_stream_to_completion(enrichment.enrich_listens, history, topics).drop(
        "arrived_ms"
    )
