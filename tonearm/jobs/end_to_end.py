"""End-to-end lake pipeline, intended to run on a schedule."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tonearm.jobs.gold import build_marts
from tonearm.jobs.serving import publish_in_place, publish_marts
from tonearm.lake import Lake
from tonearm.sources.tables import Bronze
from tonearm.sources.topics import Topics
from tonearm.streaming.bronze import ingest
from tonearm.streaming.group import StreamGroup
from tonearm.streaming.silver import conform


def run_lake_pipeline(topics: Topics, lake: Lake, database: str) -> None:
    """Process all new messages through bronze and silver, then rebuild and publish the marts.

    Each layer processes all available data before the next starts. Both streaming layers resume
    from checkpoints, so the pipeline can be rerun or interrupted without creating duplicates.
    """
    spark = topics.spark
    with StreamGroup(lake.checkpoints) as streams:
        ingest(streams, topics, lake.bronze)
    _rebuild_gold(spark, lake)
    publish_marts(spark, lake.gold, lake.serving, database)


def refresh_serving_tables(spark: SparkSession, lake: Lake, database: str) -> None:
    """Load new bronze events into silver, rebuild the marts, and publish them in place."""
    schemas = _rebuild_gold(spark, lake)
    publish_in_place(spark, lake.gold, lake.serving, database, schemas=schemas)


def _rebuild_gold(spark: SparkSession, lake: Lake) -> dict[str, StructType]:
    with StreamGroup(lake.checkpoints) as streams:
        conform(streams, Bronze(spark, lake.bronze), lake.silver)
    return build_marts(spark, lake.silver, lake.gold)
