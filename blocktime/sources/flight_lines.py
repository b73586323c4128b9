"""Reader and parser for flight reports in JSON Lines files."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import col, when, xxhash64
from pyspark.sql.streaming import DataStreamReader

from blocktime.domain import REJECT_REASON
from blocktime.functions.json_values import (
    json_code,
    json_integer,
    json_number,
    json_string,
)
from blocktime.functions.parsing import iso_date
from blocktime.operators.json_objects import extract_fields
from blocktime.schemas import FLIGHT_REPORT_SCHEMA, TABLE_SCHEMAS, to_ddl

_PARSERS_BY_TYPE: Mapping[str, Callable[[Column], Column]] = {
    "string": json_code,
    "date": lambda value: iso_date(json_string(value)),
    "double": json_number,
    "int": lambda value: json_integer(value, "int"),
}


def read_json_lines(
    reader: DataFrameReader | DataStreamReader, path: str, wrapped: bool = False
) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line_text`` with ``spark.read`` or ``readStream``.

    Plain files have one report per line. ``line_id`` is a hash of the file path and the line text,
    so unlike a line number it is stable across input splits, in both batch and streaming. Duplicate
    lines within a file share an ID. In ``wrapped`` files, a collector has already put each line in
    a JSON envelope with these three keys.
    """
    if wrapped:
        return reader.schema(to_ddl(TABLE_SCHEMAS["flight_lines"])).json(
            path, mode="FAILFAST"
        )
    return reader.text(path).select(
        xxhash64("_metadata.file_path", "value").alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
    )


def parse_flight_lines(
    lines: DataFrame, columns: Mapping[str, str] = FLIGHT_REPORT_SCHEMA
) -> DataFrame:
    """Parse each line into the given columns. An invalid value nulls only its own column.

    A line that is not a single JSON object gets a ``reject_reason``. Only rejected lines retain
    their ``file_name`` and ``line_text``.
    """
    parsers = {name: _PARSERS_BY_TYPE[dtype] for name, dtype in columns.items()}
    is_malformed = ~col("readable")
    return extract_fields(lines, "line_text", parsers).select(
        "line_id",
        *columns,
        when(is_malformed, col("file_name")).alias("file_name"),
        when(is_malformed, col("line_text")).alias("line_text"),
        when(is_malformed, "unreadable_line").alias(REJECT_REASON),
    )
