"""Batch jobs that fit, write and read decision tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from blocktime.jobs.ingest import (
    ArchiveSource,
    ingest_monthly_archives,
    read_ingested_flights,
)
from blocktime.jobs.stages import run_stages
from blocktime.operators.decision_table import (
    DECISION_TABLE_SCHEMA,
    fit_decision_table,
    fit_exact_decision_table,
)
from blocktime.sinks.files import write_csv
from blocktime.sources.csv_files import read_csv
from blocktime.sources.tables import Source


def write_decision_table(table_df: DataFrame, output: str) -> DataFrame:
    """Write the small decision table as a single CSV file sorted by distance, and read it back."""
    write_csv(
        table_df.coalesce(1).sortWithinPartitions("dist_thresh"),
        f"{output}/decision_table",
    )
    return read_decision_table(table_df.sparkSession, output, dict(table_df.dtypes))


def read_decision_table(
    spark: SparkSession, output: str, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the decision table from an output folder, deriving the default schema from its header."""
    path = f"{output}/decision_table"
    if schema is None:
        header = spark.read.csv(path, header=True).columns
        schema = {
            name: {"band": "int", **DECISION_TABLE_SCHEMA}.get(name, "string")
            for name in header
        }
    return read_csv(spark, path, schema)


def build_decision_table(
    source: Source,
    output: str,
    exact: bool = False,
    open_last_band: bool = False,
    flights_table: str = "flights",
    days_table: str = "traindays",
) -> DataFrame:
    """Fit the decision table on a folder or database's training days, then write and return it."""
    fit_fn = fit_exact_decision_table if exact else fit_decision_table
    flights_df = source.read("flights", flights_table)
    days_df = source.read("traindays", days_table)
    return write_decision_table(
        fit_fn(flights_df, days_df, open_last_band=open_last_band), output
    )


def archives_to_decision_table(
    spark: SparkSession,
    archives: ArchiveSource,
    days_df: DataFrame,
    output: str,
    run_id: str,
) -> DataFrame:
    """Ingest archives, fit and write the exact decision table, and read it back.

    Rerunning with the same ``run_id`` skips completed stages.
    """

    def fit_and_write_table() -> None:
        table_df = fit_exact_decision_table(
            read_ingested_flights(spark, output), days_df
        )
        write_decision_table(table_df, output)

    run_stages(
        spark,
        output,
        run_id,
        ingest=lambda: ingest_monthly_archives(spark, archives, output),
        decision_table=fit_and_write_table,
    )
    return read_decision_table(spark, output, DECISION_TABLE_SCHEMA)
