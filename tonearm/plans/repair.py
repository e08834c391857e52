"""Repair messages that are invalid only because typed values were encoded as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, greatest, unix_millis, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tonearm.functions.payloads import is_valid_payload, extract_typed_fields
from tonearm.schemas import MESSAGE_KEY, EventKind
from tonearm.sources.topics import decode_fields, with_checked_fields

# JSON literal syntax for each type. A string is coerced only if it matches exactly.
_LITERAL_PATTERNS = {
    LongType(): r"-?(0|[1-9]\d*)",
    DoubleType(): r"-?(0|[1-9]\d*)(\.\d+)?",
    BooleanType(): "true|false",
}
# ISO 8601 timestamp with an explicit time zone and at most millisecond precision.
_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?(Z|[+-]\d\d:\d\d)"
_TIMESTAMP_FIELDS = ("ts", "registration")


def repair_events(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Recover events from invalid messages whose mistyped fields can all be coerced unambiguously.

    Handles quoted numbers and booleans, and ISO timestamps in place of epoch milliseconds. Each
    event keeps its `MESSAGE_KEY` columns, and `repaired_fields` lists the coerced fields.
    """
    invalid_messages = (
        with_checked_fields(messages, kind.schema)
        .filter(~is_valid_payload(col("checked")))
        .withColumn("typed", extract_typed_fields(col("checked")))
    )
    string_schema = StructType(
        [StructField(name, StringType()) for name in kind.schema.names]
    )
    raw_events = decode_fields(
        invalid_messages, string_schema, keep=[*MESSAGE_KEY, "typed"]
    )

    repaired_cols = {}
    mistyped_names = []
    coercion_failures = []
    for field in sorted(kind.schema, key=lambda field: field.name):
        if field.dataType in _LITERAL_PATTERNS:
            raw_value = col(field.name)
            typed_value = col("typed")[field.name]
            repaired_cols[field.name] = coalesce(
                typed_value, _coerce_field(raw_value, field)
            )
            mistyped_names.append(
                when(raw_value.isNotNull() & typed_value.isNull(), field.name)
            )
            coercion_failures.append(
                raw_value.isNotNull() & repaired_cols[field.name].isNull()
            )
    return (
        raw_events.withColumn("repaired_fields", concat_ws(",", *mistyped_names))
        .filter((col("repaired_fields") != "") & ~greatest(*coercion_failures))
        .withColumns(repaired_cols)
        .drop("typed")
    )


def _coerce_field(raw_value: Column, field: StructField) -> Column:
    def matches(pattern: str) -> Column:
        return raw_value.rlike(rf"\A({pattern})\z")

    coerced = when(
        matches(_LITERAL_PATTERNS[field.dataType]), raw_value.try_cast(field.dataType)
    )
    if field.name in _TIMESTAMP_FIELDS:
        return coerced.when(
            matches(_ISO_TIMESTAMP_PATTERN),
            unix_millis(raw_value.try_cast("timestamp")),
        )
    return coerced
