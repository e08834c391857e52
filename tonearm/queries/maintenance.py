"""Jobs that build a table from bronze history and incrementally update it from the topics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tonearm.jobs.backfill import backfill_dates, write_fact_by_date
from tonearm.jobs.merge import merge_listens
from tonearm.jobs.refresh import refresh_daily_listens, write_daily_listens
from tonearm.plans.silver import fact_fields
from tonearm.queries.trial import create_scratch_lake
from tonearm.schemas import LISTEN, LISTEN_ATTRIBUTES, LISTEN_KEY, PAGE_VIEW
from tonearm.sources.tables import Bronze
from tonearm.sources.topics import ArchivedTopics, decode
from tonearm.storage.files import join


def fact_listens_merge(spark: SparkSession, data_folder: str) -> DataFrame:
    """Merge topic listens into the deduplicated history, inserting only new listens."""
    path = join(create_scratch_lake(spark).silver, "unique_listens")
    merge_listens(Bronze(spark, data_folder).listens, path, "stored")
    messages_df = ArchivedTopics(spark, data_folder).read(LISTEN)
    incoming_df = decode(messages_df, LISTEN, [*LISTEN_KEY, *LISTEN_ATTRIBUTES])
    return merge_listens(incoming_df, path, "inserted").read()


def gold_daily_incremental_refresh(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return listens per user and day after refreshing only the dates present in the topic."""
    mart_path = join(create_scratch_lake(spark).gold, "daily_listens")
    mart = write_daily_listens(Bronze(spark, data_folder).listens, mart_path)
    refresh_daily_listens(ArchivedTopics(spark, data_folder).read(LISTEN), mart_path)
    return mart.read()


def silver_backfill_dates(
    spark: SparkSession,
    data_folder: str,
    first: date = date(2026, 2, 1),
    last: date = date(2026, 2, 15),
) -> DataFrame:
    """Backfill late page views for a date range and return daily row counts before and after."""
    path = join(create_scratch_lake(spark).silver, "fact_page_view_events_by_date")
    fields = fact_fields(PAGE_VIEW)
    history_df = Bronze(spark, data_folder).page_views.select(*fields)
    write_fact_by_date(history_df, PAGE_VIEW, path)
    late_events_df = decode(
        ArchivedTopics(spark, data_folder).read(PAGE_VIEW), PAGE_VIEW, fields
    )
    return backfill_dates(
        history_df.unionByName(late_events_df), PAGE_VIEW, path, first, last
    )
