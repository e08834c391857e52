"""Queries for the eight gold marts and the jobs that write and publish them for serving."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonearm.jobs.end_to_end import refresh_serving_tables, run_lake_pipeline
from tonearm.jobs.gold import build_marts, read_mart, write_marts
from tonearm.jobs.serving import (
    summarize_published_marts,
    publish_marts,
    read_published,
)
from tonearm.jobs.silver import write_snapshot
from tonearm.operators.joins import union_all
from tonearm.plans import gold, silver
from tonearm.queries.trial import scratch_database_name, create_scratch_lake
from tonearm.sources.tables import Bronze
from tonearm.sources.topics import ArchivedTopics, decode
from tonearm.storage.scratch import materialize

_DAILY_MART = "daily_user_listen_counts"


def _make_silver_loader(
    spark: SparkSession, data_folder: str
) -> Callable[[str], DataFrame]:
    return partial(silver.table, load=Bronze(spark, data_folder).read)


def gold_daily_user_listen_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count listens per user and day, each weighted by the distinct timestamps in its second."""
    return gold.mart(
        "daily_user_listen_counts", _make_silver_loader(spark, data_folder)
    )


def gold_weekday_mean_listening_time(
    spark: SparkSession, data_folder: str
) -> DataFrame:
    """Compute the mean song duration per ISO week number."""
    return gold.mart(
        "weekday_mean_listening_time", _make_silver_loader(spark, data_folder)
    )


def gold_top_songs_by_play_count(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count plays for every title, without ranking or limiting the result."""
    return gold.mart("top_songs_by_play_count", _make_silver_loader(spark, data_folder))


def gold_free_vs_paid_users_comparison(
    spark: SparkSession, data_folder: str
) -> DataFrame:
    """Count listens per plan, using the listener's plan from the user dimension."""
    return gold.mart(
        "free_vs_paid_users_comparison", _make_silver_loader(spark, data_folder)
    )


def gold_mean_session_time(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each user's login success rate."""
    return gold.mart("mean_session_time", _make_silver_loader(spark, data_folder))


def gold_conversion_rates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each user's login counts on the free and paid plans, and the paid share."""
    return gold.mart("conversion_rates", _make_silver_loader(spark, data_folder))


def gold_event_status_grouping(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count page views per HTTP status."""
    return gold.mart("event_status_grouping", _make_silver_loader(spark, data_folder))


def gold_new_user_week1_behavior(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count each user's logins whose epoch second is at most a week past the stored registration."""
    return gold.mart("new_user_week1_behavior", _make_silver_loader(spark, data_folder))


def gold_layer_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write a silver snapshot, build and write all marts from it, and return their measures."""
    lake = create_scratch_lake(spark)
    write_snapshot(Bronze(spark, data_folder), lake.silver)
    build_marts(spark, lake.silver, lake.gold)
    return gold.unpivot_marts(partial(read_mart, spark, lake.gold))


def serving_publish_marts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish all marts as typed external tables and return published and rejected row counts."""
    lake = create_scratch_lake(spark)
    database = scratch_database_name()
    write_marts(spark, _make_silver_loader(spark, data_folder), lake.gold)
    publish_marts(spark, lake.gold, lake.serving, database)
    return summarize_published_marts(spark, lake.serving, database)


def serving_daily_user_listen_counts(
    spark: SparkSession, data_folder: str
) -> DataFrame:
    """Publish the daily mart and read back the rows that fit the serving schema's types."""
    lake = create_scratch_lake(spark)
    database = scratch_database_name()
    write_marts(
        spark, _make_silver_loader(spark, data_folder), lake.gold, [_DAILY_MART]
    )
    publish_marts(spark, lake.gold, lake.serving, database, [_DAILY_MART])
    return read_published(spark, database, _DAILY_MART)


def serving_tables_refresh(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the history, then the topics, and return the published measures after each refresh."""
    lake = create_scratch_lake(spark)
    database = scratch_database_name()
    topics = ArchivedTopics(spark, data_folder)
    loaders = Bronze(spark, data_folder).read, lambda kind: decode(
        topics.read(kind), kind
    )
    snapshots = []
    for run_number, load_events in enumerate(loaders, start=1):
        for kind in silver.FACTS.values():
            load_events(kind).write.parquet(
                Bronze(spark, lake.bronze).path(kind), mode="append"
            )
        refresh_serving_tables(spark, lake, database)
        measures = gold.unpivot_marts(partial(read_published, spark, database))
        snapshots.append(
            materialize(
                measures.select(lit(run_number).alias("run_number"), "*"), "served"
            )
        )
    return union_all(snapshots)


def lake_end_to_end(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the full pipeline once from the raw topics and return the published daily mart."""
    database = scratch_database_name()
    run_lake_pipeline(
        ArchivedTopics(spark, data_folder), create_scratch_lake(spark), database
    )
    return read_published(spark, database, _DAILY_MART)
