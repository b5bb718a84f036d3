"""Serialization and deserialization of JSON payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    from_json,
    json_object_keys,
    schema_of_variant,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from plantdesk.schemas import STRING, schema

_CORRUPT_RECORD_COLUMN = "_unparsed"
_PARSER_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
}


def parse_json_object(payload: Column, payload_schema: StructType) -> Column:
    """Parse UTF-8 JSON permissively, for use with ``is_json_object`` and ``get_json_field``."""
    return from_json(
        payload.cast("string"),
        schema(payload_schema, **{_CORRUPT_RECORD_COLUMN: STRING}),
        _PARSER_OPTIONS,
    )


def is_json_object(parsed: Column) -> Column:
    """Return false if the payload was null, empty, malformed or not a JSON object."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def get_json_field(parsed: Column, name: str) -> Column:
    """Return a top-level field, or null if the payload is malformed, even if partially parsed."""
    return when(is_json_object(parsed), parsed[name])


def get_json_keys(payload: Column) -> Column:
    """Return the distinct top-level keys of a payload, which must be a JSON object."""
    return array_distinct(json_object_keys(payload.cast("string")))


def string_value(variant: Column) -> Column:
    """Extract a JSON string from a variant. Return null for any other JSON type."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def integer_value(variant: Column) -> Column:
    """Extract a JSON integer of up to 64 bits from a variant. Return null for anything else."""
    return when(schema_of_variant(variant) == "BIGINT", variant.cast("long"))


def number_value(variant: Column, decimal_type: DecimalType) -> Column:
    """Cast a variant to decimal, rounding half away from zero; null if non-numeric or too large."""
    is_number = schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, variant.try_cast(decimal_type))


def encode_json_object(*columns: str) -> Column:
    """Serialize the columns to a UTF-8 JSON object, preserving column order and null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"}).cast("binary")
