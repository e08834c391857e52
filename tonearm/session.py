"""Spark configuration for CLI sessions, and scoped defaults for individual operations."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

WRITE_SETTINGS = {
    # Legacy INT96 timestamps are slower to write and have no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # File creation dominates the cost of small writes, so spread even those over several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}
CACHE_SETTINGS = {
    # Otherwise a small cached DataFrame keeps all shuffle partitions and writes a file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
STREAM_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
SESSION_SETTINGS = {
    # Adaptive query execution splits skewed partitions in joins and partitioned writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Results do not depend on the time zone; it only affects how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `spark-submit` sets the master, resources and shuffle partitions."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing at one task per core instead of one per directory."""
    num_cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Contexts may overlap across threads; each setting is reference-counted and unset on last exit.
    """
    with _setting_ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or not spark.conf.get(key, None)
        ]
        for key in managed_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
