"""Ingestion of the raw topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tonearm.functions.payloads import payload_size_bytes
from tonearm.operators.joins import union_all
from tonearm.queries.trial import create_scratch_lake
from tonearm.schemas import (
    AUTH,
    LISTEN,
    MESSAGE_KEY,
    PAGE_VIEW,
    STATUS_CHANGE,
    EventKind,
)
from tonearm.sources.tables import Bronze
from tonearm.sources.topics import ArchivedTopics
from tonearm.streaming.bronze import (
    ingest,
    ingest_repaired,
    ingest_validated,
    read_quarantine,
)
from tonearm.streaming.group import StreamGroup


def _run_ingestion(spark: SparkSession, data_folder: str, kind: EventKind) -> DataFrame:
    lake = create_scratch_lake(spark)
    with StreamGroup(lake.checkpoints) as streams:
        ingest(streams, ArchivedTopics(spark, data_folder), lake.bronze, [kind])
    return Bronze(spark, lake.bronze).read(kind)


def bronze_auth_events(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream the login topic into a typed table with one row per message."""
    return _run_ingestion(spark, data_folder, AUTH)


def bronze_listen_events(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream the listen topic into a typed table with one row per message."""
    return _run_ingestion(spark, data_folder, LISTEN)


def bronze_page_view_events(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream the page view topic into a typed table with one row per message."""
    return _run_ingestion(spark, data_folder, PAGE_VIEW)


def bronze_status_change_events(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream the plan change topic into a typed table with one row per message."""
    return _run_ingestion(spark, data_folder, STATUS_CHANGE)


def bronze_quarantine(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run validated ingestion and return the quarantined messages with their rejection reasons."""
    lake = create_scratch_lake(spark)
    with StreamGroup(lake.checkpoints) as streams:
        ingest_validated(
            streams, ArchivedTopics(spark, data_folder), lake.bronze, lake.quarantine
        )
    return read_quarantine(spark, lake.quarantine).select(
        "topic",
        *MESSAGE_KEY,
        "reason",
        payload_size_bytes(col("value")).alias("payload_bytes")
    )


def bronze_repair(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the invalid messages that can be repaired unambiguously, with the repaired fields."""
    lake = create_scratch_lake(spark)
    with StreamGroup(lake.checkpoints) as streams:
        tables = ingest_repaired(
            streams, ArchivedTopics(spark, data_folder), lake.repaired
        )
    columns = [*MESSAGE_KEY, "repaired_fields", "ts", "userId"]
    return union_all(
        table.read().select(lit(kind.topic).alias("topic"), *columns)
        for kind, table in tables.items()
    )
