"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tonearm.session import CACHE_SETTINGS, default_settings
from tonearm.storage.files import Files, join

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory used for intermediate data.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='tonearm-')}")
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted on application exit."""
    return Files(spark).make_temporary_folder(shared_folder(spark), prefix)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to shared scratch storage as Parquet and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. Counting the result reads only the Parquet footers.
    """
    spark = rows.sparkSession
    path = join(scratch_folder(spark, prefix), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost partitions are recomputed."""
    with default_settings(rows.sparkSession, CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
