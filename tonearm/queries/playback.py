"""Playback reports based on actual listening rather than song starts."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.plans import playback
from tonearm.sources.tables import Bronze


def listen_playbacks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return deduplicated listens with the seconds played before the next song started."""
    return playback.build_playbacks(Bronze(spark, data_folder).listens)


def song_skip_rates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the skip rate and average completion per song."""
    return playback.skip_rates(listen_playbacks(spark, data_folder))


def peak_concurrent_streams(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute peak concurrent playbacks per day for capacity planning."""
    return playback.concurrent_streams(listen_playbacks(spark, data_folder))


def artist_royalty_shares(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each artist's monthly pro rata and user-centric shares of subscription revenue."""
    return playback.royalty_shares(listen_playbacks(spark, data_folder))


def song_feedback(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count likes and dislikes per song, attributing each to the session's last started song."""
    bronze = Bronze(spark, data_folder)
    return playback.song_feedback(bronze.listens, bronze.page_views)
