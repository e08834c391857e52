"""Column expressions for parsing and validating JSON message payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    from_json,
    lit,
    octet_length,
    schema_of_variant,
    substring,
    try_parse_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_unparsed"
_BLANK_JSON_PATTERN = r"\A[ \t\r\n]*\z"


def decode_payload(value: Column) -> Column:
    """Decode the payload as a string, or return null if it is not valid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def parse_variant_fields(value: Column) -> Column:
    """Parse top-level fields into a map of variants, or null if the payload is not a JSON object."""
    return try_parse_json(decode_payload(value)).try_cast("map<string,variant>")


def json_type(field: Column) -> Column:
    """Return the JSON type name of a variant value from `parse_variant_fields`."""
    json_type_by_prefix = {
        "STR": "string",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "BOO": "boolean",
        "OBJ": "object",
        "ARR": "array",
    }
    type_map = create_map(
        *[lit(text) for entry in json_type_by_prefix.items() for text in entry]
    )
    return coalesce(type_map[substring(schema_of_variant(field), 1, 3)], lit("null"))


def parse_with_schema(value: Column, schema: StructType) -> Column:
    """Parse the payload into a struct of the `schema` fields plus a corrupt record column.

    Pass the result to `is_valid_payload` or `extract_typed_fields`.
    """
    return from_json(
        decode_payload(value),
        StructType([*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def is_valid_payload(parsed: Column) -> Column:
    """Check that the payload is a JSON object whose declared fields match their schema types."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def extract_typed_fields(parsed: Column) -> Column:
    """Return the schema fields as a struct, or null if the payload is not a JSON object.

    A field with the wrong JSON type becomes null without affecting other fields. Spark may also
    return partial results for malformed JSON, so the few records marked corrupt are parsed again.
    """
    corrupt_record = parsed[_CORRUPT_RECORD_COLUMN]
    is_object = (
        corrupt_record.isNull() | parse_variant_fields(corrupt_record).isNotNull()
    )
    return when(is_object, parsed.dropFields(_CORRUPT_RECORD_COLUMN))


def get_error_reason(value: Column) -> Column:
    """Classify an invalid payload as 'empty', 'malformed' or 'wrong_type'."""
    return (
        when(value.isNull() | decode_payload(value).rlike(_BLANK_JSON_PATTERN), "empty")
        .when(parse_variant_fields(value).isNull(), "malformed")
        .otherwise("wrong_type")
    )


def payload_size_bytes(value: Column) -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(octet_length(value), lit(0)).cast("long")
