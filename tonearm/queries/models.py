"""Queries for the SQL models: dimensions that keep every version of a key, and affected marts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tonearm.models.project import build, build_summary, load_models, preview
from tonearm.plans import gold, silver, table_audits
from tonearm.queries.trial import scratch_database_name, create_scratch_lake
from tonearm.sources.tables import Bronze


def _preview_model(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    return preview(Bronze(spark, data_folder), load_models(), name)


def sql_models_build(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build all views and tables in dependency order and return their row counts and checksums."""
    models = load_models()
    database = scratch_database_name()
    build(
        Bronze(spark, data_folder), models, database, create_scratch_lake(spark).models
    )
    return build_summary(spark, models, database)


def silver_dim_user_distinct(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return every distinct version of each user's attributes."""
    return _preview_model(spark, data_folder, "dim_user")


def silver_dim_song_distinct(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the distinct combinations of title, artist and duration."""
    return _preview_model(spark, data_folder, "dim_song")


def silver_dim_location_distinct(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the distinct combinations of location and coordinates."""
    return _preview_model(spark, data_folder, "dim_location")


def silver_dim_time_distinct(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return distinct event timestamps (ms) with calendar fields, including anonymous events."""
    return _preview_model(spark, data_folder, "dim_time")


def gold_daily_listens_distinct_time(
    spark: SparkSession, data_folder: str
) -> DataFrame:
    """Return the daily mart variant in which anonymous events also inflate the counts."""
    return _preview_model(spark, data_folder, "daily_user_listen_counts")


def gold_free_vs_paid_distinct_dim(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return listens per subscription level, counting each once per version of its user."""
    return _preview_model(spark, data_folder, "free_vs_paid_users_comparison")


def gold_new_user_week1_distinct_dim(
    spark: SparkSession, data_folder: str
) -> DataFrame:
    """Return first-week logins, counting each once per qualifying version of its user."""
    return _preview_model(spark, data_folder, "new_user_week1_behavior")


def gold_conversion_rates_decimal(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count each user's logins per subscription level, with the paid share as an exact decimal."""
    return _preview_model(spark, data_folder, "conversion_rates")


def mart_definition_diff(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the rows in each mart that differ between the gold job and the SQL models."""
    bronze = Bronze(spark, data_folder)
    job_df = gold.unpivot_marts(
        partial(gold.mart, silver=partial(silver.table, load=bronze.read))
    )
    model_df = gold.unpivot_marts(partial(preview, bronze, load_models()))
    return table_audits.compare_marts(job_df, model_df)
