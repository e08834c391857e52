"""Data quality and reliability audits for the topics, the tables and the service."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.plans import reliability, sketches, table_audits, topic_audits
from tonearm.schemas import EVENT_KINDS
from tonearm.sources.tables import Bronze
from tonearm.sources.topics import ArchivedTopics, read_all_messages


def payload_schema_drift(spark: SparkSession, data_folder: str) -> DataFrame:
    """List each topic's JSON fields and types, and whether its schema declares them."""
    return topic_audits.schema_drift(
        read_all_messages(ArchivedTopics(spark, data_folder))
    )


def topic_offset_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report message count, payload bytes and missing offsets for each topic partition."""
    return topic_audits.offset_audit(
        read_all_messages(ArchivedTopics(spark, data_folder))
    )


def arrival_lag_quantiles_approx(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate arrival lag quantiles per topic and day, to help choose a late-data threshold."""
    return sketches.arrival_lag(read_all_messages(ArchivedTopics(spark, data_folder)))


def client_clock_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count timestamps per user agent that are unset, in seconds, in the future or too old."""
    return topic_audits.clock_audit(
        read_all_messages(ArchivedTopics(spark, data_folder))
    )


def bronze_column_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and skew of every bronze column."""
    bronze = Bronze(spark, data_folder)
    return table_audits.profile_columns(
        {kind.table: bronze.read(kind) for kind in EVENT_KINDS}
    )


def silver_integrity_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count orphaned fact rows, duplicate listens and keys with conflicting attributes."""
    bronze = Bronze(spark, data_folder)
    return table_audits.integrity_audit(
        bronze.logins, bronze.listens, bronze.page_views
    )


def daily_mart_reconciliation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Reconcile the true daily listen count with both published versions of the daily mart."""
    bronze = Bronze(spark, data_folder)
    return table_audits.daily_mart_reconciliation(
        bronze.logins, bronze.listens, bronze.page_views
    )


def session_event_loss(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count missing and duplicate page views per day, using each session's sequence numbers."""
    return reliability.event_loss(Bronze(spark, data_folder).page_views)


def service_outages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report the periods in which the server error rate reached 10%, and the users affected."""
    return reliability.detect_outages(Bronze(spark, data_folder).page_views)
