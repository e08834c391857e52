"""Temporary lakes for running a job over a data directory without modifying a real lake."""

import uuid

from pyspark.sql import SparkSession

from tonearm.lake import Lake
from tonearm.storage.scratch import scratch_folder


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory, deleted on application exit."""
    return Lake.at(scratch_folder(spark, "lake"))


def scratch_database_name() -> str:
    """Generate a unique database name. Spark's default catalog does not persist across runs."""
    return f"trial_{uuid.uuid4().hex}"
