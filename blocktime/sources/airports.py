"""Reader for the airport reference file."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blocktime.domain import REJECT_REASON
from blocktime.operators.airports import (
    filter_any_field,
    lookup_timezone,
    parse_coordinates,
)
from blocktime.operators.ordering import get_latest_per_key
from blocktime.schemas import TABLE_SCHEMAS, to_ddl
from blocktime.sources.csv_files import read_numbered_lines, read_positional_csv

# Zero-based field indexes in the airport file.
AIRPORT_FIELD_INDEXES = {"airport_seq_id": 0, "latitude": 21, "longitude": 26}

DEFAULT_COUNTRY = "United States"


def parse_airports(
    lines: DataFrame,
    field_indexes: Mapping[str, int] = AIRPORT_FIELD_INDEXES,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Parse the ID and coordinates of a country's airports, keeping the last line for each ID.

    Lines with too few fields are dropped; :func:`~blocktime.jobs.files.load_airports` stores them.
    """
    records = read_positional_csv(lines, field_indexes).filter(
        col(REJECT_REASON).isNull() & (col("airport_seq_id") != "")
    )
    airports = filter_any_field(records, country).select(
        "airport_seq_id",
        *parse_coordinates(col("latitude"), col("longitude")),
        "line_no"
    )
    return get_latest_per_key(airports, ["airport_seq_id"], ["line_no"]).drop("line_no")


def read_airports_with_timezones(
    spark: SparkSession, airports_path: str, grid_path: str
) -> DataFrame:
    """Read airports from a plain or gzipped CSV file and look up time zones in a Parquet grid."""
    grid = spark.read.schema(to_ddl(TABLE_SCHEMAS["zone_cells"])).parquet(grid_path)
    return lookup_timezone(
        parse_airports(read_numbered_lines(spark, airports_path)), grid
    )
