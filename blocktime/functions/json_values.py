"""Type-strict JSON value parsers and row-to-JSON serialisation.

Spark can read any JSON value into a string column, but ``"12"`` and ``12`` then become
indistinguishable. Strings in a document are therefore prefixed with a space before parsing, and the
parsers below detect the type from the first character. This is twice as fast as storing each value
as a variant.

A type mismatch returns null; values are never coerced.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, replace, substr, to_json, when

# Timestamps in JSON files are UTC with second precision.
JSON_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}

STRING_MARKER = " "

_INTEGER_PATTERN = r"\A-?\d++\z"


def mark_json_strings(document: Column) -> Column:
    """Prefix every string value and key in a JSON document with a space.

    Escaped backslashes and quotes are first rewritten as Unicode escapes, so every remaining quote
    opens or closes a string. The space added after a closing quote is insignificant whitespace.
    """
    escaped = replace(document, lit("\\\\"), lit("\\u005c"))
    escaped = replace(escaped, lit('\\"'), lit("\\u0022"))
    normalized = when(document.contains("\\"), escaped).otherwise(document)
    return replace(normalized, lit('"'), lit('"' + STRING_MARKER))


def json_string(value: Column) -> Column:
    """Return the original value of a JSON string, with the marker removed."""
    return when(value.startswith(STRING_MARKER), substr(value, lit(2)))


def json_code(value: Column) -> Column:
    """Return a non-empty JSON string, or the text of an integer that the producer left unquoted."""
    is_nonempty_string = value.startswith(STRING_MARKER) & (value != STRING_MARKER)
    return when(is_nonempty_string, substr(value, lit(2))).when(
        value.rlike(_INTEGER_PATTERN), value
    )


def json_number(value: Column) -> Column:
    """Parse a JSON number that fits a double. Only numbers start with a minus sign or a digit."""
    return when((value >= "-") & (value < ":"), value.cast("double"))


def json_integer(value: Column, kind: str = "bigint") -> Column:
    """Parse a JSON number that has no fraction or exponent and fits the integer type ``kind``."""
    return when(value.rlike(_INTEGER_PATTERN), value.try_cast(kind))


def to_json_payload(columns: Iterable[str]) -> Column:
    """Serialise columns to a JSON object with upper-case keys and UTC timestamps, omitting nulls."""
    payload_struct = expr(
        f"struct({', '.join(f'`{name}` AS `{name.upper()}`' for name in columns)})"
    )
    return to_json(payload_struct, {**JSON_TIME_OPTIONS, "ignoreNullFields": "true"})
