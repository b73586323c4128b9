"""Parquet, CSV and JSON writers. Each overwrites its previous output, so reruns are idempotent."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from blocktime import storage
from blocktime.functions.json_values import JSON_TIME_OPTIONS
from blocktime.session import session_settings

# Standard CSV: quotes are doubled, whitespace is preserved, and only nulls become empty fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so each must be small enough for a single task.
_CSV_ROWS_PER_FILE = 2_000_000

_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
    "parquet.writer.version": "v2",
    # Each task buffers one row group per open file.
    "parquet.block.size": str(32 * 1024 * 1024),
}


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites previous Spark output at the path, but no other files.

    Raises ``FileExistsError`` if the path holds other files, so a typo cannot cause data loss.
    """
    spark = rows.sparkSession
    if storage.exists(spark, path):
        marker_paths = (
            posixpath.join(path, name) for name in ("_SUCCESS", "_temporary")
        )
        is_spark_output = any(
            storage.exists(spark, marker_path) for marker_path in marker_paths
        )
        if not is_spark_output and not storage.is_empty_folder(spark, path):
            raise FileExistsError(
                f"{path} holds files that are not the output of an earlier run"
            )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_parquet(
    rows: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Write a Parquet table with the given Spark writer options and read it back."""
    safe_overwrite_writer(rows, path).options(**options).partitionBy(
        *partition_by
    ).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_compact_parquet(
    rows: DataFrame, path: str, *partition_by: str, rising: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`write_parquet`, but smaller, notably for JSON and sorted ``rising`` columns."""
    delta_encoding_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in rising
    }
    timestamp_settings = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    with session_settings(rows.sparkSession, timestamp_settings):
        return write_parquet(
            rows,
            path,
            *partition_by,
            **_COMPACT_PARQUET_OPTIONS,
            **delta_encoding_options,
        )


def write_csv(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write CSV files that each have a header and no index column."""
    writer = safe_overwrite_writer(rows, path).options(
        **CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    )
    writer.partitionBy(*partition_by).csv(path)


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Write sharded JSON lines with UTC timestamps and no null fields, and read them back."""
    safe_overwrite_writer(rows, path).options(**JSON_TIME_OPTIONS).json(
        path, ignoreNullFields=True
    )
    reader = rows.sparkSession.read.schema(rows.schema).options(**JSON_TIME_OPTIONS)
    return reader.json(path, mode="FAILFAST")


def write_metrics(summary: DataFrame, path: str) -> DataFrame:
    """Write a single-row summary to a file as one JSON object and read it back."""
    rows = summary.take(2)
    if len(rows) != 1:
        raise ValueError("a metrics summary must have exactly one row")
    storage.write_json(summary.sparkSession, path, rows[0].asDict(recursive=True))
    return summary.sparkSession.read.schema(summary.schema).json(path)
