"""Data quality checks for the raw messages returned by `sources.topics.read_all_messages`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    bit_count,
    bit_or,
    btrim,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    lag,
    length,
    lit,
    pmod,
    regexp_extract_all,
    size,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from tonearm.functions.clock import DAY_MS, MINUTE_MS, SECOND_MS, floor_div
from tonearm.functions.payloads import (
    json_type,
    payload_size_bytes,
    parse_variant_fields,
)
from tonearm.plans.events import filter_not_null
from tonearm.schemas import EVENT_KINDS
from tonearm.sources.topics import decode_fields

# Tolerances for forward clock skew and for late events buffered by offline clients.
CLOCK_SLACK_MS = 5 * MINUTE_MS
MAX_DELAY_MS = 30 * DAY_MS

_WORD_BITS = 64
_WORDS_PER_SLICE = 1 << 16


def schema_drift(messages: DataFrame) -> DataFrame:
    """List each topic's top-level fields and JSON types, and whether its schema declares them."""
    field = explode(parse_variant_fields(col("value"))).alias("field_name", "field")
    fields = messages.select("topic", "arrived_at", field)
    declared_names = create_map(
        *[lit(item) for kind in EVENT_KINDS for item in (kind.topic, kind.schema.names)]
    )
    return fields.groupBy(
        "topic", "field_name", json_type(col("field")).alias("json_type")
    ).agg(
        array_contains(declared_names[col("topic")], col("field_name")).alias(
            "declared"
        ),
        count("*").alias("messages"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )


def clock_audit(messages: DataFrame) -> DataFrame:
    """Count invalid event timestamps per user agent, using broker arrival time as the reference."""
    schema = StructType().add("userAgent", "string").add("ts", "long")
    events = filter_not_null(decode_fields(messages, schema, keep=["arrived_at"]), "ts")
    ts = col("ts")
    arrival_ms = unix_millis("arrived_at")
    fault_type = (
        when(ts <= 0, "unset")
        .when(ts > arrival_ms + CLOCK_SLACK_MS, "ahead")
        .when(ts >= arrival_ms - MAX_DELAY_MS, None)
        .when(F.abs(ts * SECOND_MS - arrival_ms) <= MAX_DELAY_MS, "in_seconds")
        .otherwise("behind")
    )
    fault_types = ("unset", "in_seconds", "ahead", "behind")
    return (
        events.withColumn("fault", fault_type)
        .groupBy("userAgent")
        .agg(
            count("*").alias("events"),
            *[count_if(col("fault") == name).alias(name) for name in fault_types],
            (count("fault") / count("*")).alias("wrong_share"),
        )
    )


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report message volume and missing offsets for each topic partition.

    Offsets are packed into 64-bit bitmap words before the shuffle. A gap is either a run of zeros
    between set bits within a word, or the missing range between consecutive non-empty words. Words
    are merged per slice first, so no task has to sort an entire topic partition.
    """
    partition_keys = ["topic", "partition_id"]
    bit_position = pmod("msg_offset", lit(_WORD_BITS)).cast("int")
    bitmap = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_position))
    zero_runs = regexp_extract_all(btrim(F.bin(bitmap), lit("0")), lit("(0+)"))
    words = messages.groupBy(
        *partition_keys, floor_div("msg_offset", _WORD_BITS).alias("word")
    ).agg(
        bit_count(bitmap).alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        size(zero_runs).alias("gaps"),
        length(array_max(zero_runs)).alias("largest_gap"),
        F.sum(payload_size_bytes(col("value"))).alias("payload_bytes"),
    )
    words = words.withColumn("slice", floor_div("word", _WORDS_PER_SLICE))
    return _merge_offset_ranges(
        _merge_offset_ranges(words, [*partition_keys, "slice"]), partition_keys
    )


def _merge_offset_ranges(offset_ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the statistics of non-overlapping offset ranges into one row per key."""
    previous_end = lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    gap_before = coalesce(col("first_offset") - previous_end - 1, lit(0))
    message_count = F.sum("messages")
    first = F.min("first_offset")
    last = F.max("last_offset")
    return (
        offset_ranges.withColumn("gap_before", gap_before)
        .groupBy(*keys)
        .agg(
            message_count.alias("messages"),
            first.alias("first_offset"),
            last.alias("last_offset"),
            (F.sum("gaps") + count_if(col("gap_before") > 0)).alias("gaps"),
            (last - first - (message_count - 1)).alias("missing_offsets"),
            F.max(greatest("largest_gap", "gap_before")).alias("largest_gap"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )
