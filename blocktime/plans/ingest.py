"""Queries that ingest monthly archives and flight filings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from blocktime.jobs import ingest
from blocktime.session import new_run_folder
from blocktime.sources import archives
from blocktime.sources.tables import read_table

REINGESTED_MONTH = (2023, 3)
SECOND_LOAD_START = datetime(2023, 1, 1, tzinfo=UTC)


def compute_totals_by_archive(flights_df: DataFrame) -> DataFrame:
    """Compute control totals (row count and total arrival delay) per source archive."""
    return flights_df.groupBy("archive_id", "year", "month").agg(
        count("*").alias("flights"), F.sum("arr_delay").alias("arr_delay_sum")
    )


def ingest_monthly_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest valid fetch of each archive path and return the typed flight table."""
    output_dir = new_run_folder(spark, "ingest")
    ingest.ingest_monthly_archives(
        spark, read_table(spark, data_dir, "monthly_archives"), output_dir
    )
    return ingest.read_ingested_flights(spark, output_dir)


def reingest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each month's earliest fetch, refresh one month and return the control totals."""
    archives_df = read_table(spark, data_dir, "monthly_archives")
    output_dir = new_run_folder(spark, "ingest")
    if REINGESTED_MONTH in ingest.ingest_monthly_archives(
        spark, archives_df, output_dir, fetch="earliest"
    ):
        ingest.reingest_month(spark, archives_df, *REINGESTED_MONTH, output_dir)
    return compute_totals_by_archive(ingest.read_ingested_flights(spark, output_dir))


def extract_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the intact archives and return the name, size and MD5 of each member file."""
    archives_df = read_table(spark, data_dir, "monthly_archives")
    return ingest.extract_members(spark, archives_df, new_run_folder(spark, "members"))


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status and record counts of each fetch, to identify archives to refetch."""
    return archives.audit_archives(read_table(spark, data_dir, "monthly_archives"))


def merge_refiled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert filings loaded since 2023 into the earlier load and return the latest per flight."""
    flights_df = read_table(spark, data_dir, "flights")
    output_dir = new_run_folder(spark, "filings")
    in_first_load = col("loaded_at") < SECOND_LOAD_START
    ingest.upsert_filings(flights_df.filter(in_first_load), output_dir)
    return ingest.upsert_filings(flights_df.filter(~in_first_load), output_dir).select(
        *ingest.FLIGHT_KEY, "flight_id", "dest", "dep_delay", "arr_delay", "loaded_at"
    )
