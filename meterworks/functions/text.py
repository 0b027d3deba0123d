"""Strict parsers for JSON and CSV text.

Spark's built-in parsers are permissive: they ignore content after the first JSON value and accept
``NaN``, ``1d`` or a bare year as numbers and timestamps. Quality checks must detect such malformed input.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowComments": "false",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Random per-process key, to avoid collisions with the input data.
_SENTINEL = f"m{uuid.uuid4().hex[:12]}"
_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?+)*+)'
_INTEGER_PATTERN = r"^[+-]?\d++\z"
_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_json_record(text: Column, schema: str) -> Column:
    """Parse exactly one JSON object into a struct. Return null if it is malformed or its types violate ``schema``.

    The text is wrapped in an array and followed by a sentinel element. Trailing content either
    invalidates the array or shifts the sentinel. For duplicate keys, the last value is used.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed = F.from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{schema}, {_SENTINEL} boolean>>, fault string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (
        parsed["fault"].isNull()
        & F.get(parsed[_SENTINEL], 1)[_SENTINEL]
        & F.is_valid_utf8(text)
    )
    return F.when(is_valid, F.get(parsed[_SENTINEL], 0))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes, preserving the quotes in each field."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def csv_text(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field. Return null if the result is empty."""
    unquoted = F.when(
        field.startswith('"'), F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
    ).otherwise(field)
    return F.when(~field.isin("", '""'), unquoted)


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a decimal string as the SQL type ``data_type``. Return null if it is invalid or out of range."""
    return F.when(
        text.rlike(_NUMBER_PATTERN if data_type == "double" else _INTEGER_PATTERN),
        text.try_cast(data_type),
    )
