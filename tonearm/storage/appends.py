"""Insert-only writes to a plain Parquet directory."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonearm.functions.clock import storage_date
from tonearm.operators.joins import lookup_join
from tonearm.operators.pruning import compute_pruning_bounds, split_by_batch_keys
from tonearm.session import WRITE_SETTINGS, default_settings, listing_settings
from tonearm.storage.files import Files, join
from tonearm.storage.scratch import cached

# Hadoop stages a job's files in a directory named after this setting, then commits everything in
# it. Using a new value per write prevents orphaned files from a killed job from being committed.
_STAGING_ID_SETTING = "mapreduce.job.application.attempt.id"
_DATE_COLUMN = "storage_date"


class ParquetFolder:
    """A Parquet directory with an explicit schema, so it can be read even when empty."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        return self._read(self.path)

    def _read(self, *paths: str) -> DataFrame:
        with default_settings(self.spark, listing_settings(self.spark)):
            return (
                self.spark.read.schema(self.schema)
                .parquet(*paths)
                .select(*self.schema.names)
            )


class KeyedFolder(ParquetFolder):
    """An append-only Parquet directory with one row per key.

    Inserts are deduplicated against the stored data, so replaying an insert or retrying a partial
    one adds only the missing rows. Concurrent writers are not supported.

    `time` optionally names an epoch-millisecond column that is determined by the key. Rows are
    then partitioned by its `storage_date` and sorted by time. An insert lists and reads only the
    date partitions it affects, and skips Parquet pages outside its time ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        time: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.time = time
        self._files = Files(spark)
        self._files.make_folder(path)
        if time and any(name.endswith(".parquet") for name in self._files.names(path)):
            raise ValueError(
                f"{path} is not filed by date: insert its rows into a new folder"
            )

    def is_empty(self) -> bool:
        return self._files.is_empty(self.path)

    def read_near(
        self, batch_df: DataFrame, keys: Sequence[str], margin_ms: int = 0
    ) -> DataFrame:
        """Read a superset of the stored rows that match `batch_df` on `keys` within `margin_ms`."""
        if self.time:
            dates, time_filter = compute_pruning_bounds(batch_df, self.time, margin_ms)
            partition_paths = (
                join(self.path, f"{_DATE_COLUMN}={day}") for day in dates
            )
            stored_df = self._read(*filter(self._files.exists, partition_paths)).filter(
                time_filter
            )
        else:
            stored_df = self.read()
        return split_by_batch_keys(stored_df, batch_df, keys, batch_df.count()).near

    def insert_unseen(
        self, df: DataFrame, candidates_df: DataFrame | None = None
    ) -> None:
        """Append rows whose keys are not stored yet. `df` must already be deduplicated by key.

        Pass an existing `read_near` result for `df` as `candidates_df` to avoid reading it again.
        """
        df = df.select(*self.schema.names)
        if self.is_empty():
            self._append(df)
            return
        with cached(df):
            stored_keys_df = (
                self.read_near(df, self.keys)
                if candidates_df is None
                else candidates_df
            ).select(*self.keys)
            with cached(
                lookup_join(df, stored_keys_df, self.keys, "left_anti")
            ) as new_df:
                # Most batches add no new dimension rows; skip the write to avoid empty files.
                if new_df.count():
                    self._append(new_df)

    def _append(self, df: DataFrame) -> None:
        if self.time:
            rebalanced_df = df.withColumn(_DATE_COLUMN, storage_date(self.time)).hint(
                "rebalance", _DATE_COLUMN
            )
            writer = rebalanced_df.sortWithinPartitions(
                _DATE_COLUMN, self.time
            ).write.partitionBy(_DATE_COLUMN)
        else:
            writer = df.write
        with default_settings(df.sparkSession, WRITE_SETTINGS if self.time else {}):
            writer.option(_STAGING_ID_SETTING, 1 + secrets.randbelow(2**31 - 1))
            writer.parquet(self.path, mode="append")
