"""Write date-partitioned fact tables and backfill date ranges with late-arriving events."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tonearm.functions.clock import event_date, date_range_to_ms
from tonearm.plans.events import is_from_source, union_by_source
from tonearm.plans.silver import build_fact
from tonearm.schemas import EventKind
from tonearm.storage.versions import VersionedTable, replace_table


def _build_fact_with_date(events: DataFrame, kind: EventKind) -> DataFrame:
    return build_fact(events, kind).withColumn("event_date", event_date())


def write_fact_by_date(events: DataFrame, kind: EventKind, path: str) -> VersionedTable:
    """Write the silver fact table for `events`, partitioned by `event_date`."""
    return replace_table(_build_fact_with_date(events, kind), path, "event_date")


def backfill_dates(
    events: DataFrame, kind: EventKind, path: str, start_date: date, end_date: date
) -> DataFrame:
    """Rebuild the partitions between `start_date` and `end_date`, inclusive, from `events`.

    The range is overwritten atomically. Dates without events are emptied, and other partitions
    are untouched. Returns `rows_before` and `rows_after` for each date in the resulting table.
    """
    if end_date < start_date:
        raise ValueError(
            f"The last date, {end_date}, is before the first, {start_date}"
        )
    table = VersionedTable(events.sparkSession, path)
    before_df = table.read()
    # The coarse `ts` filter enables row group skipping; the `event_date` filter is exact.
    ts_filter = col("ts").between(*date_range_to_ms(start_date, end_date))
    backfill_df = _build_fact_with_date(events.filter(ts_filter), kind).filter(
        col("event_date").between(start_date, end_date)
    )
    table.overwrite(
        backfill_df,
        [
            start_date + timedelta(days)
            for days in range((end_date - start_date).days + 1)
        ],
    )
    return (
        union_by_source(before=before_df, after=table.read())
        .groupBy("event_date")
        .agg(
            *[
                count_if(is_from_source(source)).alias(f"rows_{source}")
                for source in ("before", "after")
            ]
        )
        .filter(col("rows_after") > 0)
    )
