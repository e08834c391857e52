"""Serving layer: publish marts as external tables whose integers fit unsigned column types.

The serving database silently wraps on integer overflow, so rows are validated before publishing.
Rows with out-of-range values are written unchanged to a separate table of rejected rows.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, lit, when
from pyspark.sql.types import IntegralType, StructType

from tonearm.concurrency import run_concurrently
from tonearm.jobs.gold import read_mart
from tonearm.operators.joins import union_all
from tonearm.plans.events import is_from_source, union_by_source
from tonearm.plans.gold import MARTS
from tonearm.storage.catalog import (
    declare_table,
    ensure_database,
    register,
    quote_identifier,
    quote_literal,
)
from tonearm.storage.files import Files, join
from tonearm.storage.replacement import Replacement
from tonearm.storage.versions import Version, VersionedTable


@dataclass(frozen=True)
class UnsignedType:
    """An unsigned serving type and the narrowest signed Spark type that holds its range."""

    bits: int
    spark_type: str

    def excludes(self, value: Column) -> Column:
        return ~value.between(0, 2**self.bits - 1)


UINT8 = UnsignedType(8, "smallint")
UINT16 = UnsignedType(16, "int")
UINT32 = UnsignedType(32, "bigint")

# Serving database type for each integer mart column.
SERVING_TYPES = {
    "userId": UINT32,
    "year": UINT16,
    "month": UINT8,
    "day": UINT8,
    "weekday": UINT8,
    "status": UINT16,
    "free_count": UINT32,
    "paid_count": UINT32,
    "listen_count": UINT32,
    "event_count": UINT32,
    "user_count": UINT32,
    "play_count": UINT32,
    "new_user_behavior": UINT32,
}
CURRENT_FOLDER = "current"
_OTHER_CLICKHOUSE_TYPES = {"string": "String", "double": "Float64"}


def split_by_type_range(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid rows, cast to their serving types, and rejected rows.

    Rejected rows list the columns that failed the range check in `out_of_range`.
    """
    integer_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]
    if unmapped_cols := [name for name in integer_cols if name not in SERVING_TYPES]:
        raise ValueError(f"No serving type is declared for {unmapped_cols}")
    is_out_of_range = {
        name: SERVING_TYPES[name].excludes(col(name)) for name in integer_cols
    }
    violations = [when(is_out_of_range[name], name) for name in integer_cols]
    checked_df = rows.withColumn("out_of_range", concat_ws(",", *violations))
    is_valid = col("out_of_range") == ""
    cast_exprs = {
        name: col(name).cast(SERVING_TYPES[name].spark_type) for name in integer_cols
    }
    # Unlike `~is_valid`, this predicate is pushed down, so the scan skips fully in-range pages.
    rejected_df = checked_df.filter(
        reduce(operator.or_, is_out_of_range.values(), lit(False))
    )
    return (
        checked_df.filter(is_valid).drop("out_of_range").withColumns(cast_exprs),
        rejected_df,
    )


def publish_marts(
    spark: SparkSession,
    gold_folder: str,
    serving_folder: str,
    database: str,
    names: Sequence[str] = tuple(MARTS),
) -> None:
    """Publish stored marts as `database.<mart>`, with their rejected rows in `rejected/<mart>`.

    All marts are staged in new folders before any table is committed, so a failure during
    staging does not affect readers.
    """

    def stage_mart(name: str) -> dict[VersionedTable, Version]:
        valid_df, rejected_df = split_by_type_range(read_mart(spark, gold_folder, name))
        published = VersionedTable(spark, join(serving_folder, name), valid_df.schema)
        rejected = VersionedTable(
            spark, join(serving_folder, "rejected", name), rejected_df.schema
        )
        return {
            published: published.stage(valid_df),
            rejected: rejected.stage(rejected_df),
        }

    def commit_mart(name: str) -> None:
        for table, version in staged[name].items():
            table.commit(version)
        published, _ = staged[name]
        register(published, database, name)

    staged = dict(zip(names, run_concurrently(spark, stage_mart, names)))
    ensure_database(spark, database, serving_folder)
    run_concurrently(spark, commit_mart, names)


def publish_in_place(
    spark: SparkSession,
    gold_folder: str,
    serving_folder: str,
    database: str,
    names: Sequence[str] = tuple(MARTS),
    schemas: Mapping[str, StructType] | None = None,
) -> None:
    """Publish like `publish_marts`, but to fixed `current/<mart>` folders registered only once.

    Readers see new data without a catalog update, but a query running during the swap may fail
    and need a retry. Use a dedicated database for these tables.
    Pass the `schemas` returned by `build_marts` to skip schema inference.
    """
    current_folder = join(serving_folder, CURRENT_FOLDER)

    def stage_mart(name: str) -> tuple[StructType, list[Replacement]]:
        mart_df = read_mart(
            spark, gold_folder, name, schemas[name] if schemas else None
        )
        valid_df, rejected_df = split_by_type_range(mart_df)
        published = Replacement.stage(valid_df, current_folder, name)
        rejected = Replacement.stage(
            rejected_df, join(current_folder, "rejected"), name
        )
        return valid_df.schema, [published, rejected]

    def commit_mart(name: str) -> None:
        serving_schema, replacements = staged[name]
        for replacement in replacements:
            replacement.switch()
        declare_table(spark, database, name, serving_schema, join(current_folder, name))

    staged = dict(zip(names, run_concurrently(spark, stage_mart, names)))
    ensure_database(spark, database, serving_folder)
    run_concurrently(spark, commit_mart, names)


def read_published(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a published mart through its external table."""
    return spark.table(quote_identifier(database, name))


def read_rejected(spark: SparkSession, serving_folder: str, name: str) -> DataFrame:
    """Read the rows rejected when the mart was last published."""
    return VersionedTable(spark, join(serving_folder, "rejected", name)).read()


def build_clickhouse_ddl(
    spark: SparkSession,
    serving_folder: str,
    database: str,
    name: str,
    in_place: bool = False,
) -> str:
    """Build the ClickHouse DDL for a mart's published files.

    With `in_place`, the DDL points to a fixed folder and stays valid when the mart is republished.
    """
    if in_place:
        folder = join(serving_folder, CURRENT_FOLDER, name)
    else:
        (folder,) = VersionedTable(spark, join(serving_folder, name)).folders()
    column_defs = []
    for column, spark_type in spark.read.parquet(folder).dtypes:
        clickhouse_type = (
            _OTHER_CLICKHOUSE_TYPES.get(spark_type)
            or f"UInt{SERVING_TYPES[column].bits}"
        )
        column_defs.append(f"{quote_identifier(column)} Nullable({clickhouse_type})")
    path_glob = quote_literal(join(Files(spark).qualified(folder), "*.parquet"))
    return (
        f"CREATE OR REPLACE TABLE {quote_identifier(database, name)} ({', '.join(column_defs)}) "
        f"ENGINE = HDFS({path_glob}, 'Parquet');"
    )


def summarize_published_marts(
    spark: SparkSession, serving_folder: str, database: str
) -> DataFrame:
    """Return the published and rejected row counts for each mart."""

    def count_rows(name: str) -> DataFrame:
        sources = {
            "published": read_published(spark, database, name).select(),
            "rejected": read_rejected(spark, serving_folder, name).select(),
        }
        count_exprs = [
            count_if(is_from_source(source)).alias(f"{source}_rows")
            for source in sources
        ]
        return union_by_source(**sources).agg(lit(name).alias("mart"), *count_exprs)

    return union_all(run_concurrently(spark, count_rows, MARTS))
