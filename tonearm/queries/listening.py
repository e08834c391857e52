"""Listening reports by song, artist, time and location."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.plans import catalogue, charts, listening, networks, silver, sketches
from tonearm.queries.trial import create_scratch_lake
from tonearm.sources.tables import Bronze
from tonearm.storage.files import join
from tonearm.storage.versions import replace_table


def daily_listens_exact(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return exact listen counts per user and day, counting each listen once."""
    return listening.daily_listens(Bronze(spark, data_folder).listens)


def daily_listen_totals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return total listens per user and day as a drop-in replacement for the daily mart."""
    return daily_listens_exact(spark, data_folder).drop("session_listen_count")


def mean_listening_by_weekday(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate listens and listening time by day of the week."""
    return listening.listens_by_weekday(Bronze(spark, data_folder).listens)


def users_by_level(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return distinct listener counts and listening volume per subscription level."""
    return listening.listens_by_level(Bronze(spark, data_folder).listens)


def listening_time_rollup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Roll up listens, listeners and listening time by hour, day, month, year and overall."""
    return listening.time_rollup(Bronze(spark, data_folder).listens)


def top_songs_ranked(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank the top 100 titles by play count."""
    return charts.top_titles(Bronze(spark, data_folder).listens)


def weekly_song_chart(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each week's top ten songs with their rank in the previous week."""
    return charts.weekly_chart(Bronze(spark, data_folder).listens)


def artist_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the play count, listener count and most played song per artist."""
    return charts.artist_summary(Bronze(spark, data_folder).listens)


def dim_song_canonical(spark: SparkSession, data_folder: str) -> DataFrame:
    """Map each spelling variant of a song to its canonical (most played) spelling."""
    return catalogue.build_canonical_song_map(Bronze(spark, data_folder).listens)


def similar_songs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the five most similar songs for each song, by relative session overlap."""
    return networks.similar_songs(Bronze(spark, data_folder).listens)


def artist_flow_rank(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank artists using the graph of transitions between consecutive songs."""
    return networks.artist_flow_rank(Bronze(spark, data_folder).listens)


def listen_duration_quantiles_approx(
    spark: SparkSession, data_folder: str
) -> DataFrame:
    """Estimate the median and tail quantiles of song duration per week and subscription level."""
    return sketches.duration_quantiles(Bronze(spark, data_folder).listens)


def song_heavy_hitters_approx(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find titles with roughly 0.5% or more of all plays, using bounded memory."""
    return sketches.heavy_hitter_titles(Bronze(spark, data_folder).listens)


def listening_by_location(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return listens, listeners and the top artist per location, with coordinates for mapping."""
    bronze = Bronze(spark, data_folder)
    return listening.listens_by_location(
        bronze.listens, silver.dim_location(bronze.logins)
    )


def listeners_by_level_approx(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate daily, monthly and all-time listeners per level from stored daily sketches."""
    daily_df = sketches.daily_listener_sketches(Bronze(spark, data_folder).listens)
    table = replace_table(
        daily_df, join(create_scratch_lake(spark).gold, "listener_sketches")
    )
    return sketches.listeners_per_period(table.read())
