"""Gold layer: rebuild and overwrite the eight marts from the stored silver tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonearm.concurrency import run_concurrently
from tonearm.plans.gold import (
    MARTS,
    mart,
    build_shared_loader,
    group_marts_by_shared_scan,
)
from tonearm.schemas import SILVER_SCHEMAS
from tonearm.sources.tables import read_silver
from tonearm.storage.files import join
from tonearm.storage.replacement import Replacement


def build_marts(
    spark: SparkSession, silver_folder: str, gold_folder: str
) -> dict[str, StructType]:
    """Overwrite each mart as plain Parquet files directly under `gold_folder/<mart>`.

    Each silver table is listed once, so all marts see the same files while streams append more.
    Returns the schema of each mart.
    """
    required_tables = {
        name for definition in MARTS.values() for name in definition.inputs
    }
    # List fact files first to give late-arriving dimension rows as much time as possible to land.
    silver_tables = {
        name: read_silver(spark, silver_folder, name)
        for name in SILVER_SCHEMAS
        if name in required_tables
    }
    return write_marts(spark, silver_tables.__getitem__, gold_folder)


def write_marts(
    spark: SparkSession,
    silver: Callable[[str], DataFrame],
    gold_folder: str,
    names: Sequence[str] = tuple(MARTS),
) -> dict[str, StructType]:
    """Write marts like `build_marts`, using the `silver` callable to load tables by name."""
    schemas = {}

    def write_group(group: Sequence[str]) -> None:
        load_table = build_shared_loader(group, silver)
        for name in group:
            mart_df = mart(name, load_table)
            Replacement.stage(mart_df, gold_folder, name).switch()
            schemas[name] = mart_df.schema

    run_concurrently(spark, write_group, group_marts_by_shared_scan(names))
    return schemas


def read_mart(
    spark: SparkSession, gold_folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a stored mart. Pass `schema` to avoid a Spark job for schema inference."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(join(gold_folder, name))
