"""Helpers for reading and filtering document tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from tonearm.sources.tables import table_path
from tonearm.storage.scratch import materialize

MAX_BROADCAST_BYTES_CONF = "spark.tonearm.corpus.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48


def read_table(
    spark: SparkSession, directory: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(spark, directory, name))


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def document_id() -> Column:
    return col("doc_id").cast("long")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(document_id().alias("doc_id"), text_or_empty().alias("text"))


def text_hash() -> Column:
    """Hash the text to distinguish rows whose `doc_id` is null or duplicated."""
    return xxhash64(text_or_empty())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def broadcast_if_small(df: DataFrame, values_per_row: int) -> DataFrame:
    """Materialize a narrow DataFrame and mark it for broadcast if it fits the size limit.

    Broadcasting avoids shuffling document text. Above the limit, a regular shuffle join is used.
    """
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    materialized = materialize(df, "join-side")
    estimated_bytes = materialized.count() * (_ROW_OVERHEAD_BYTES + 8 * values_per_row)
    return broadcast(materialized) if estimated_bytes <= max_bytes else materialized


def exclude_documents(
    docs: DataFrame, rejected: DataFrame, content_hash: Column
) -> DataFrame:
    """Anti-join `docs` against `rejected` on `doc_id` (null-safe) and `content_hash`."""
    id_col = unique_column_name(docs, "id")
    hash_col = unique_column_name(docs, "hash")
    rejected_keys = broadcast_if_small(rejected.toDF(id_col, hash_col).distinct(), 2)
    join_condition = [
        document_id().eqNullSafe(col(id_col)),
        content_hash == col(hash_col),
    ]
    return docs.join(rejected_keys, join_condition, "left_anti")
