"""Strict parsers for string columns.

Spark's casts are lenient: they accept ``2023-1`` as a date and ``NaN`` or ``1d`` as a number.
These functions return null for such input and never raise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"

# Possessive quantifiers keep the regular expression engine from recursing on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'((?:"{_QUOTED_TEXT_PATTERN}")?+[^,]*+),'


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return when(F.abs(number) < float("inf"), number)


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing leading and trailing spaces."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def whole_number(text: Column) -> Column:
    """Parse an integer, allowing a zero fractional part such as ``1.00``."""
    number = text.try_cast("double")
    return when(
        text.rlike(_DECIMAL_PATTERN) & (number % 1 == 0), number.try_cast("int")
    )


def parse_text(text: Column, data_type: str) -> Column:
    """Parse text as a ``string``, ``date``, ``double`` or ``int``. Empty text returns null."""
    if data_type == "string":
        return when(text != "", text)
    return {"date": iso_date, "double": decimal_number, "int": whole_number}[data_type](
        text
    )


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of fields. Unlike ``from_csv``, this exposes the field count.

    Quoted fields may contain commas and doubled quotes.
    """

    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"', "$1")
        unescaped = replace(unquoted, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN)), unquote
    )
