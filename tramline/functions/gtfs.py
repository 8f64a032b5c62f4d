"""Column expressions for splitting GTFS CSV records and parsing their values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split_part,
    transform,
    when,
)

from tramline.schemas import Schema

# Matches a field and its trailing comma. The field is either quoted, with inner quotes doubled, or unquoted.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_COMPACT_DATE_PATTERN = r"^(?!0000)(\d{4})(\d{2})(\d{2})\z"


def split_record(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, preserving their quotes.

    ``from_csv`` needs the field count up front and does not expose a record's actual field count. Both vary
    from file to file.
    """
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def field_value(field: Column) -> Column:
    """Unquote and unescape a CSV field. Empty fields, quoted or not, become null."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def parse_header(line: Column) -> Column:
    return transform(
        split_record(line), lambda field: coalesce(field_value(field), lit(""))
    )


def parse_integer(text: Column) -> Column:
    return text.try_cast("int")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double. A plain cast would also accept ``NaN`` and ``12f``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_sequence(text: Column) -> Column:
    """Parse a ``stop_sequence`` of one to nine digits."""
    return when(text.rlike(r"^[0-9]{1,9}\z"), text.try_cast("int"))


def parse_time(text: Column) -> Column:
    """Parse ``H:MM:SS`` or ``HH:MM:SS`` into seconds. Hours may exceed 23 for trips that run past midnight."""
    hours, minutes, seconds = (
        split_part(text, lit(":"), lit(part)).try_cast("int") for part in (1, 2, 3)
    )
    return when(
        text.rlike(r"^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"),
        3600 * hours + 60 * minutes + seconds,
    )


def parse_flag(text: Column) -> Column:
    return when(text.isin("0", "1"), text == "1")


def parse_date(text: Column) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` date. Invalid dates become null."""
    iso_date = regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3")
    return when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


_PARSERS = {
    "int": parse_integer,
    "double": parse_decimal,
    "boolean": parse_flag,
    "date": parse_date,
}


def parse_typed_columns(schema: Schema) -> dict[str, Column]:
    """Return a parsing expression for each non-string column in the schema. Invalid values become null."""
    return {
        name: _PARSERS[data_type](col(name))
        for name, data_type in schema.items()
        if data_type != "string"
    }
