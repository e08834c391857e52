"""Queries for the star schema tables written by the silver streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tonearm.operators.joins import union_all
from tonearm.queries.trial import create_scratch_lake
from tonearm.schemas import SILVER_SCHEMAS
from tonearm.sources.tables import Bronze, read_silver
from tonearm.streaming.group import StreamGroup
from tonearm.streaming.silver import conform


def _build_silver_tables(
    spark: SparkSession, data_folder: str, *names: str
) -> list[DataFrame]:
    lake = create_scratch_lake(spark)
    with StreamGroup(lake.checkpoints) as streams:
        conform(streams, Bronze(spark, data_folder), lake.silver, names)
    return [read_silver(spark, lake.silver, name) for name in names]


def silver_layer_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build all seven silver tables in one job and return their row and distinct user counts."""
    count_dfs = []
    for name, df in zip(
        SILVER_SCHEMAS, _build_silver_tables(spark, data_folder, *SILVER_SCHEMAS)
    ):
        user_count = count_distinct("userId") if "userId" in df.columns else lit(None)
        count_dfs.append(df.agg(lit(name), count("*"), user_count.cast("long")))
    return union_all(
        df.toDF("table_name", "row_count", "user_count") for df in count_dfs
    )


def silver_fact_auth_events(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return login attempts that have a user ID, with an event timestamp added."""
    return _build_silver_tables(spark, data_folder, "fact_auth_events")[0]


def silver_fact_listen_events(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return listens that have a user ID, with an event timestamp added."""
    return _build_silver_tables(spark, data_folder, "fact_listen_events")[0]


def silver_fact_page_view_events(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return page views that have a user ID, with an event timestamp added."""
    return _build_silver_tables(spark, data_folder, "fact_page_view_events")[0]


def silver_dim_user(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return one row per user, from the first login attempt in arrival order."""
    return _build_silver_tables(spark, data_folder, "dim_user")[0]


def silver_dim_song(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return one row per title and artist, from the first listen in arrival order."""
    return _build_silver_tables(spark, data_folder, "dim_song")[0]


def silver_dim_location(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return one row per city, state and zip, from the first login attempt in arrival order."""
    return _build_silver_tables(spark, data_folder, "dim_location")[0]


def silver_dim_time(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return calendar fields per timestamp (ms) of non-anonymous logins, listens and page views."""
    return _build_silver_tables(spark, data_folder, "dim_time")[0]
