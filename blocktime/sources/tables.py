"""Readers for input tables stored in a Parquet directory or a database."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from blocktime.schemas import TABLE_SCHEMAS, to_ddl
from blocktime.sources.database import Credentials, DatabaseSource

# Approximate maximum micro-batch size for a stream that is processing a backlog.
BYTES_PER_BATCH = 64 * 1024**3


class Source(Protocol):
    """Interface for reading input tables."""

    spark: SparkSession

    def read(self, schema_name: str, table_name: str | None = None) -> DataFrame:
        """Read a table with a declared schema. ``table_name`` defaults to ``schema_name``."""


@dataclass(frozen=True)
class FolderSource:
    """A source that reads each table from a file or directory named ``<table_name>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, schema_name: str, table_name: str | None = None) -> DataFrame:
        """Read a table with the schema declared for ``schema_name``."""
        path = f"{self.folder}/{table_name or schema_name}.parquet"
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[schema_name])).parquet(path)


def open_source(spark: SparkSession, location: str) -> Source:
    """Return a database source for a ``.json`` credentials file, otherwise a folder source."""
    if location.endswith(".json"):
        return DatabaseSource(spark, Credentials.from_file(spark, location))
    return FolderSource(spark, location)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a declared table from a directory."""
    return FolderSource(spark, folder).read(table_name)


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a declared table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).options(
        maxBytesPerTrigger=bytes_per_batch
    )
    # The streaming file source accepts a single-file table only if its path is a glob pattern.
    return reader.parquet(f"{folder}/{{{table_name}.parquet}}")


def query_views(
    spark: SparkSession, statement: str, /, **tables: DataFrame
) -> DataFrame:
    """Run a SQL query over the given DataFrames, using each keyword as the table name.

    The names are CTEs scoped to the query, so the session's views and tables are not affected.
    """
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
    query = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} ({query}\n)", **tables)
