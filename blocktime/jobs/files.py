"""Batch jobs that load raw files into typed tables and quarantine malformed records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blocktime.domain import REJECT_REASON
from blocktime.schemas import FLIGHT_REPORT_SCHEMA
from blocktime.sinks.files import write_parquet
from blocktime.sinks.quarantine import filter_accepted, write_with_quarantine
from blocktime.sources.airports import (
    AIRPORT_FIELD_INDEXES,
    DEFAULT_COUNTRY,
    parse_airports,
)
from blocktime.sources.csv_files import (
    read_labelled_csv,
    read_numbered_lines,
    read_positional_csv,
)
from blocktime.sources.flight_lines import parse_flight_lines, read_json_lines


def load_flight_lines(
    spark: SparkSession, files: str, output: str, wrapped: bool = False
) -> DataFrame:
    """Load and return flight reports from JSON-lines files. Malformed lines are quarantined."""
    parsed_df = parse_flight_lines(read_json_lines(spark.read, files, wrapped))
    return filter_accepted(
        write_with_quarantine(parsed_df, f"{output}/reports")
    ).select("line_id", *FLIGHT_REPORT_SCHEMA)


def load_labelled_csv(spark: SparkSession, pattern: str, output: str) -> DataFrame:
    """Load and return records from training CSV files. Unlabelled records are quarantined."""
    return filter_accepted(
        write_with_quarantine(read_labelled_csv(spark, pattern), f"{output}/labelled")
    )


def load_airports(
    spark: SparkSession,
    file: str,
    output: str,
    positions: Mapping[str, int] = AIRPORT_FIELD_INDEXES,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Return a country's airports from the airport file, quarantining lines with too few fields."""
    lines_df = read_numbered_lines(spark, file)
    rejected_df = read_positional_csv(lines_df, positions).filter(
        col(REJECT_REASON).isNotNull()
    )
    write_parquet(
        rejected_df.select("line_text", REJECT_REASON), f"{output}/short_airport_lines"
    )
    return parse_airports(lines_df, positions, country)
