"""Read and decode raw messages from Kafka or a Parquet archive of the topics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit
from pyspark.sql.types import StructType

from tonearm.functions.payloads import parse_with_schema, extract_typed_fields
from tonearm.operators.joins import union_all
from tonearm.schemas import EVENT_KINDS, MESSAGE_SCHEMA, EventKind
from tonearm.sources.tables import FILES_PER_BATCH, stream_parquet, table_path

# Without a limit, a single task would read an entire skewed Kafka partition.
_MESSAGES_PER_TASK = 1_000_000
_MESSAGES_PER_BATCH = 1_000_000_000


class Topics(Protocol):
    """A message source with one topic per event type, conforming to `schemas.MESSAGE_SCHEMA`."""

    spark: SparkSession

    def read(self, kind: EventKind) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, kind: EventKind) -> DataFrame:
        """Stream the topic from its earliest message, unless resuming from a checkpoint."""


@dataclass(frozen=True)
class KafkaTopics:
    """Reader for Kafka topics. `options`, such as rate limits, are passed to Spark's connector.

    `arrived_at` is the record's timestamp, so the topics should be set to `LogAppendTime`.
    """

    spark: SparkSession
    brokers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, kind: EventKind) -> DataFrame:
        return self._load(self.spark.read, kind)

    def stream(self, kind: EventKind) -> DataFrame:
        return self._load(self.spark.readStream, kind)

    def _load(self, reader, kind: EventKind) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": kind.table,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            "maxOffsetsPerTrigger": str(_MESSAGES_PER_BATCH),
            **self.options,
        }
        return reader.load(format="kafka", **options).select(
            col("offset").alias("msg_offset"),
            col("partition").cast("long").alias("partition_id"),
            col("timestamp").alias("arrived_at"),
            col("key").alias("msg_key"),
            "value",
        )


@dataclass(frozen=True)
class ArchivedTopics:
    """Reader for topics archived as Parquet. `files_per_batch` limits the micro-batch size."""

    spark: SparkSession
    folder: str
    files_per_batch: int = FILES_PER_BATCH

    def read(self, kind: EventKind) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self._path(kind))

    def stream(self, kind: EventKind) -> DataFrame:
        return stream_parquet(
            self.spark, self._path(kind), MESSAGE_SCHEMA, self.files_per_batch
        )

    def _path(self, kind: EventKind) -> str:
        return table_path(self.spark, self.folder, kind.topic)


def read_all_messages(topics: Topics) -> DataFrame:
    """Union the messages from all four topics, adding the topic name as a `topic` column."""
    return union_all(
        topics.read(kind).withColumn("topic", lit(kind.topic)) for kind in EVENT_KINDS
    )


def with_checked_fields(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Add a `checked` column with the result of `parse_with_schema`, parsing each payload once.

    The `explode` generator blocks predicate pushdown. Without it, the parsing expression would
    be duplicated in every filter on a parsed field.
    """
    parsed_col = parse_with_schema(col("value"), schema)
    return messages_df.withColumn("checked", explode(array(parsed_col)))


def decode_fields(
    messages_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns and decode the `schema` fields (all null if parsing fails)."""
    decoded_fields = inline(array(extract_typed_fields(col("checked"))))
    return with_checked_fields(messages_df, schema).select(*keep, decoded_fields)


def decode(
    messages_df: DataFrame,
    kind: EventKind,
    fields: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode each message into a typed event, optionally restricted to `fields`."""
    field_names = kind.schema.names if fields is None else fields
    return decode_fields(
        messages_df, StructType([kind.schema[name] for name in field_names]), keep
    )
