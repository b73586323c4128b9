"""Strict parsing of JSON objects in a string column, once per row and entirely in the JVM."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, from_json, lit

from blocktime.functions.json_values import STRING_MARKER, mark_json_strings
from blocktime.operators.frames import with_column_evaluated_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_objects(
    df: DataFrame, json_col: str, field_names: Iterable[str]
) -> DataFrame:
    """Add a ``readable`` flag and one untyped column per field, read from its upper-case JSON key.

    ``readable`` is true if the input is exactly one well-formed JSON object. Missing and ``null``
    fields become null; decode other values with :mod:`~blocktime.functions.json_values`.
    """
    json_keys = {name: f"`{STRING_MARKER}{name.upper()}`" for name in field_names}
    # Spark ignores anything after the first JSON value, so wrap the input in an envelope that ends
    # with a sentinel item. Trailing content then either fails to parse or displaces the sentinel.
    # The input cannot spoof the sentinel, because its key has no string marker.
    marked_json = mark_json_strings(col(json_col))
    envelope = concat(lit('{"items": ['), marked_json, lit(', {"closed": true}]}'))
    item_fields = ", ".join(
        [*(f"{key}: string" for key in json_keys.values()), "closed: boolean"]
    )
    schema = f"items array<struct<{item_fields}>>, fault string"
    is_well_formed = "_parsed.fault IS NULL AND size(_parsed.items) = 2 AND get(_parsed.items, 1).closed"
    return (
        with_column_evaluated_once(
            df, "_parsed", from_json(envelope, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "_object", expr(f"CASE WHEN {is_well_formed} THEN _parsed.items[0] END")
        )
        .selectExpr(
            "*",
            "_object IS NOT NULL AS readable",
            *(f"_object.{key} AS `{name}`" for name, key in json_keys.items()),
        )
        .drop("_parsed", "_object")
    )


def extract_fields(
    df: DataFrame, json_col: str, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Add ``readable`` and one typed column per parser. An invalid value affects only its column."""
    typed_cols = {name: parse(col(name)) for name, parse in parsers.items()}
    return parse_objects(df, json_col, parsers).withColumns(typed_cols)
