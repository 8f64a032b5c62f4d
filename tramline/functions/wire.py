"""The telemetry wire format: one UTF-8 JSON object per message."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    json_object_keys,
    regexp_replace,
    struct,
    to_json,
    try_validate_utf8,
)

from tramline.schemas import MESSAGE_SCHEMA, to_ddl

# Populated in a parsed message if the JSON is malformed or does not match the schema.
CORRUPT_RECORD_FIELD = "_flaw"

# Match unquoted numbers in string fields. Without quotes, the parser normalizes 7.10 to 7.1 and 1e3 to 1000.0.
_TEXT_FIELDS = "|".join(
    name for name, data_type in MESSAGE_SCHEMA.items() if data_type == "string"
)
_NUMERIC_TEXT_FIELD_PATTERN = rf'("(?:{_TEXT_FIELDS})"\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}}])'


def decode_payload(payload: Column) -> Column:
    """Decode the payload to a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def parse_message(text: Column, allow_non_finite: bool = False) -> Column:
    """Parse JSON into a struct of the schema fields and :data:`CORRUPT_RECORD_FIELD`. Never raises on bad input.

    A missing or mistyped field becomes null without affecting the others. Numbers in string fields are preserved
    verbatim, so the ids 7.1 and 7.10 stay distinct. JSON cannot represent NaN or infinity; ``allow_non_finite``
    accepts the quoted strings that :func:`encode_message` writes for them, which are otherwise type mismatches.
    """
    options = {
        "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
        "allowNonNumericNumbers": str(allow_non_finite).lower(),
    }
    quoted = regexp_replace(text, _NUMERIC_TEXT_FIELD_PATTERN, '$1"$2"')
    return from_json(
        quoted, to_ddl({**MESSAGE_SCHEMA, CORRUPT_RECORD_FIELD: "string"}), options
    )


def is_complete_object(text: Column) -> Column:
    return json_object_keys(text).isNotNull()


def parse_raw_fields(text: Column) -> Column:
    """Parse top-level JSON fields of any type into a map of strings, or null if the input is not an object."""
    return from_json(text, "map<string, string>")


def encode_message() -> Column:
    """Serialize a row's message fields to a JSON payload, keeping null fields and full coordinate precision."""
    return to_json(struct(*MESSAGE_SCHEMA), {"ignoreNullFields": "false"}).cast(
        "binary"
    )
