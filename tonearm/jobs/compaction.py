"""Compact the small files appended by a stream into a date-partitioned fact table."""

import math
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    pmod,
    xxhash64,
)

from tonearm.functions.clock import (
    INVALID_TIMESTAMP_RANGES,
    event_date,
    date_range_to_ms,
)
from tonearm.operators.joins import lookup_join
from tonearm.operators.pruning import build_range_filter
from tonearm.storage.versions import VersionedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionError(RuntimeError):
    """Raised when the compacted row counts do not reconcile with the source files."""


@dataclass(frozen=True)
class _PartitionStats:
    rows: int
    bytes: float
    files: int


_StatsByDate = dict[date | None, _PartitionStats]


def compact_by_date(
    source_df: DataFrame, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> VersionedTable:
    """Compact an append-only fact table, read from its files, into files of about `target_bytes`.

    Only partitions with new rows since the last compaction are rewritten. The new version is
    committed after validating row counts per partition. The source files are left in place
    because the stream still owns them.
    """
    rows = source_df.withColumn("event_date", event_date())
    table = VersionedTable(rows.sparkSession, path, rows.schema, "event_date")
    source_stats = _collect_partition_stats(rows)
    compacted_counts = table.current().progress
    source_counts = _get_row_counts(source_stats)
    if any(
        source_counts.get(day, 0) < count for day, count in compacted_counts.items()
    ):
        raise CompactionError(f"The appended files lack rows that {path} holds")
    changed_stats = {
        day: stats
        for day, stats in source_stats.items()
        if stats.rows != compacted_counts.get(str(day))
    }
    if not changed_stats:
        return table

    dates = list(changed_stats)
    staged_version = table.stage(
        _dealt_into_files(_prune_by_dates(rows, dates), changed_stats, target_bytes),
        dates,
    )
    staged_stats = _collect_partition_stats(table.read(dates, staged_version))
    # Small files compress poorly, so their size can overestimate the number of output files needed.
    fragmented_stats = {
        day: stats
        for day, stats in staged_stats.items()
        if stats.files > 1 + 4 * stats.bytes // target_bytes
    }
    if fragmented_stats:
        recompacted_df = _dealt_into_files(
            table.read(list(fragmented_stats), staged_version),
            fragmented_stats,
            target_bytes,
        )
        staged_version = table.stage(
            recompacted_df, list(fragmented_stats), staged_version
        )
        staged_stats = _collect_partition_stats(table.read(dates, staged_version))

    if _get_row_counts(staged_stats) != _get_row_counts(changed_stats):
        raise CompactionError(
            f"Row counts differ after compaction; {path} was not switched"
        )
    table.commit(replace(staged_version, progress=source_counts))
    return table


def summarize_partitions(listens: DataFrame) -> DataFrame:
    """Return row, user and file counts and listening time per date of a compacted listen table."""
    return listens.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        count_distinct("userId").alias("user_count"),
        F.sum("duration").alias("listening_seconds"),
        count_if(col("_metadata.row_index") == 0).alias("file_count"),
    )


def _get_row_counts(stats_by_date: _StatsByDate) -> dict[str, int]:
    return {str(day): stats.rows for day, stats in stats_by_date.items()}


def _collect_partition_stats(rows: DataFrame) -> _StatsByDate:
    """Collect stats per date, prorating the size of multi-date files by row count."""
    row_fraction = col("rows") / F.sum("rows").over(Window.partitionBy("file"))
    file_id = xxhash64("_metadata.file_path").alias("file")
    stats_df = (
        rows.groupBy("event_date", file_id, "_metadata.file_size")
        .agg(F.count("*").alias("rows"))
        .withColumn("bytes", col("file_size") * row_fraction)
        .groupBy("event_date")
        .agg(F.sum("rows"), F.sum("bytes"), F.count("*"))
    )
    return {day: _PartitionStats(*stats) for day, *stats in stats_df.collect()}


def _prune_by_dates(rows: DataFrame, dates: Collection[date | None]) -> DataFrame:
    """Filter on `ts` to skip files with no rows for `dates`. Rows for other dates may remain."""
    ts_ranges = [date_range_to_ms(day, day) for day in dates if day]
    if None in dates:
        ts_ranges += INVALID_TIMESTAMP_RANGES
    return rows.filter(build_range_filter("ts", ts_ranges, or_null=None in dates))


def _dealt_into_files(
    rows: DataFrame, stats_by_date: _StatsByDate, target_bytes: int
) -> DataFrame:
    """Select the dates in `stats_by_date` and repartition each into one task per output file.

    Small dates share a task, which writes one file per date.
    """
    spark = rows.sparkSession
    file_counts = [
        max(1, round(stats.bytes / target_bytes)) for stats in stats_by_date.values()
    ]
    min_tasks_by_size = math.ceil(
        sum(stats.bytes for stats in stats_by_date.values()) / target_bytes
    )
    num_tasks = max(
        *file_counts, min_tasks_by_size, spark.sparkContext.defaultParallelism
    )
    # One row per date, so this is small enough to broadcast.
    file_layout = pa.table(
        {
            "event_date": pa.array(list(stats_by_date), pa.date32()),
            "last_file": pa.array(accumulate(file_counts), pa.int32()),
            "files": pa.array(file_counts, pa.int32()),
        }
    )
    # Hashing file name and row index spreads even duplicate rows and is stable across task retries.
    hashed_df = rows.withColumn(
        "place", F.hash("_metadata.file_name", "_metadata.row_index")
    )
    return (
        lookup_join(
            hashed_df, broadcast(spark.createDataFrame(file_layout)), ["event_date"]
        )
        .select(
            *rows.columns, (col("last_file") - pmod("place", "files")).alias("file")
        )
        .repartitionById(num_tasks, col("file") % num_tasks)
        .drop("file")
    )
