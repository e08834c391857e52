"""Event filters and unions shared across plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tonearm.functions.clock import event_date, is_valid_timestamp
from tonearm.operators.joins import union_all


def filter_not_null(events: DataFrame, *columns: str) -> DataFrame:
    """Drop events with a null in any of `columns`. Unlike `dropna`, allows predicate pushdown."""
    for name in columns:
        events = events.filter(col(name).isNotNull())
    return events


def get_dated_user_events(events: DataFrame) -> DataFrame:
    """Return events with a user ID and a valid timestamp, adding their UTC `event_date`."""
    return (
        filter_not_null(events, "userId")
        .filter(is_valid_timestamp())
        .withColumn("event_date", event_date())
    )


def union_by_source(**events_by_source: DataFrame) -> DataFrame:
    """Union event DataFrames, recording each one's keyword argument name in `source`."""
    return union_all(
        events.withColumn("source", lit(name))
        for name, events in events_by_source.items()
    )


def is_from_source(source: str) -> Column:
    """Return whether a row of `union_by_source` came from the given source."""
    return col("source") == source
