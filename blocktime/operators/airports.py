"""Airport dimension transformations: coordinate parsing, time zone lookup and flight enrichment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, count, floor, lit, when

from blocktime.domain import CLOCK_COLUMNS_BY_SIDE
from blocktime.functions.clocks import SECONDS_PER_DAY, utc_offset_seconds
from blocktime.functions.parsing import decimal_number
from blocktime.operators.frames import broadcast_if_small

ZONE_COLUMNS = ("origin_status", "origin_tz", "dest_status", "dest_tz")


def filter_any_field(
    records: DataFrame, value: str, fields_col: str = "fields"
) -> DataFrame:
    """Keep records where any field equals ``value`` exactly. Substrings do not match."""
    return records.filter(array_contains(fields_col, value))


def parse_coordinates(latitude: Column, longitude: Column) -> list[Column]:
    """Parse coordinate strings as degrees. Values that are not finite numbers become null."""
    return [
        decimal_number(latitude).alias("latitude"),
        decimal_number(longitude).alias("longitude"),
    ]


def lookup_timezone(
    points: DataFrame, tz_grid: DataFrame, cells_per_degree: int = 2
) -> DataFrame:
    """Add ``zone_status`` and ``tz`` by joining coordinates to a time zone grid.

    The grid has one row per ``lat_cell`` and ``lon_cell``. The status is ``invalid`` for missing
    or out-of-range coordinates, ``none`` if no grid cell matches, and ``ok`` otherwise.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    is_valid = latitude.between(-90, 90) & longitude.between(-180, 180)
    cell_keys = {
        "lat_cell": when(is_valid, floor(latitude * cells_per_degree)),
        "lon_cell": when(is_valid, floor(longitude * cells_per_degree)),
    }
    status = (
        when(col("tz").isNotNull(), "ok").when(is_valid, "none").otherwise("invalid")
    )
    return (
        points.withColumns(cell_keys)
        .join(tz_grid, list(cell_keys), "left")
        .select(*points.columns, status.alias("zone_status"), "tz")
    )


def attach_airport_zones(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the origin and destination time zone and zone status to batch or streaming flights.

    ``airports`` must have one row per ``airport_seq_id``. Unmatched IDs get the status
    ``unknown``, so no flights are dropped.
    """
    lookup = broadcast_if_small(airports.select("airport_seq_id", "zone_status", "tz"))
    enriched = flights
    for side in CLOCK_COLUMNS_BY_SIDE:
        join_key = f"{side}_airport_seq_id"
        status_col = f"{side}_status"
        enriched = enriched.join(
            lookup.toDF(join_key, status_col, f"{side}_tz"), join_key, "left"
        )
        enriched = enriched.withColumn(status_col, coalesce(status_col, lit("unknown")))
    return enriched.select(*flights.columns, *ZONE_COLUMNS)


def compute_airport_day_offsets(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the UTC offset, day length and flight count per origin airport and date.

    Only dates with departures and airports with a resolved time zone are included.
    """
    join_key = "origin_airport_seq_id"
    zones = airports.filter("zone_status = 'ok'").select(
        col("airport_seq_id").alias(join_key), "tz"
    )
    day, zone = col("fl_date"), col("tz")
    offset = utc_offset_seconds(day, zone)
    next_offset = utc_offset_seconds(day + 1, zone)
    return (
        flights.filter(day.isNotNull())
        .groupBy(join_key, "fl_date")
        .agg(count("*").alias("flights"))
        .join(broadcast_if_small(zones), join_key)
        .select(
            join_key,
            "fl_date",
            "tz",
            offset.alias("offset_seconds"),
            ((SECONDS_PER_DAY + offset - next_offset) / 60)
            .cast("int")
            .alias("day_minutes"),
            "flights",
        )
    )


def compute_route_distances(flights: DataFrame) -> DataFrame:
    """Return the maximum reported distance for each (origin, destination) pair."""
    return (
        flights.filter(
            "origin IS NOT NULL AND dest IS NOT NULL AND distance IS NOT NULL"
        )
        .groupBy("origin", "dest")
        .agg(F.max("distance").alias("distance"))
    )
