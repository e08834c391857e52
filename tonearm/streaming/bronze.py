"""Bronze layer: ingest raw JSON into one typed, append-only Parquet table per event kind."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tonearm.functions.payloads import get_error_reason, is_valid_payload
from tonearm.operators.joins import union_all
from tonearm.plans.repair import repair_events
from tonearm.schemas import EVENT_KINDS, MESSAGE_SCHEMA, EventKind
from tonearm.sources.topics import Topics, decode, with_checked_fields
from tonearm.storage.appends import ParquetFolder
from tonearm.storage.files import join
from tonearm.streaming.group import StreamGroup

QUARANTINE_SCHEMA = (
    StructType(list(MESSAGE_SCHEMA)).add("topic", "string").add("reason", "string")
)


def ingest(
    streams: StreamGroup,
    topics: Topics,
    folder: str,
    kinds: Sequence[EventKind] = EVENT_KINDS,
) -> None:
    """Append one row per message. Messages that cannot be parsed become all-null rows."""
    for kind in kinds:
        events = decode(topics.stream(kind), kind)
        streams.append(f"bronze/{kind.table}", events, join(folder, kind.table))


def ingest_validated(
    streams: StreamGroup,
    topics: Topics,
    folder: str,
    quarantine_path: str,
    kinds: Sequence[EventKind] = EVENT_KINDS,
) -> None:
    """Append valid messages to bronze and invalid ones, unchanged, to a per-topic quarantine.

    Validation depends only on the payload and both sinks are exactly-once, so every message is
    written to exactly one of them, even across restarts.
    """
    is_valid = is_valid_payload(col("checked"))
    for kind in kinds:
        messages = with_checked_fields(topics.stream(kind), kind.schema)
        events = messages.filter(is_valid).select(
            *[f"checked.{name}" for name in kind.schema.names]
        )
        invalid_messages = messages.filter(~is_valid).withColumns(
            {"topic": lit(kind.topic), "reason": get_error_reason(col("value"))}
        )
        streams.append(f"bronze/{kind.table}", events, join(folder, kind.table))
        streams.append(
            f"quarantine/{kind.topic}",
            invalid_messages.select(*QUARANTINE_SCHEMA.names),
            join(quarantine_path, kind.topic),
        )


def ingest_repaired(
    streams: StreamGroup,
    topics: Topics,
    folder: str,
    kinds: Sequence[EventKind] = EVENT_KINDS,
) -> dict[EventKind, ParquetFolder]:
    """Repair invalid messages where possible and append them to separate bronze tables.

    The quarantine has the same layout as a topic archive, so it can be used as `topics`.
    """
    return {
        kind: streams.append(
            f"repaired/{kind.table}",
            repair_events(topics.stream(kind), kind),
            join(folder, kind.table),
        )
        for kind in kinds
    }


def read_quarantine(
    spark: SparkSession, quarantine_path: str, kinds: Sequence[EventKind] = EVENT_KINDS
) -> DataFrame:
    """Read quarantined messages with their topic and error reason."""
    return union_all(
        spark.read.schema(QUARANTINE_SCHEMA).parquet(join(quarantine_path, kind.topic))
        for kind in kinds
    )
