"""Queries on airport time zones, UTC timestamps and flight events."""

from datetime import UTC, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from blocktime.domain import CLOCK_COLUMNS, REJECT_REASON
from blocktime.functions.clocks import format_timestamp, utc_date
from blocktime.jobs import events
from blocktime.operators import airports, flight_times, recent_delays
from blocktime.operators.feed import (
    PAYLOAD_FIELDS,
    decode_payloads,
    event_payload_struct,
    find_missing_events,
)
from blocktime.operators.frames import ensure_min_partitions, with_column_evaluated_once
from blocktime.schemas import FLIGHT_REPORT_SCHEMA
from blocktime.session import new_run_folder
from blocktime.sources.airports import parse_airports
from blocktime.sources.tables import read_table

# Timestamps that split the stored events into time ranges for publishing.
FEED_TIME_BOUNDARIES = (
    datetime(2023, 5, 1, tzinfo=UTC),
    datetime(2023, 5, 3, tzinfo=UTC),
)

_EVENT_FIELDS = (
    *("origin", "dest", "wheels_off", "wheels_on", "arr_time"),
    *("dep_delay", "taxi_out", "taxi_in", "arr_delay", "distance"),
)


def locate_airport_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time zone of every United States airport, from its coordinates."""
    airports_df = parse_airports(read_table(spark, data_dir, "airport_lines"))
    return airports.lookup_timezone(
        airports_df, read_table(spark, data_dir, "zone_cells")
    )


def _load_flights_and_airports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    flights = read_table(spark, data_dir, "flights").select(
        "flight_id", *FLIGHT_REPORT_SCHEMA
    )
    return flights, locate_airport_zones(spark, data_dir)


def attach_airport_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's origin and destination time zones, including failed lookups."""
    flights_with_zones = airports.attach_airport_zones(
        *_load_flights_and_airports(spark, data_dir)
    )
    return flights_with_zones.select("flight_id", *airports.ZONE_COLUMNS)


def airport_day_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual UTC offset and day length for each airport and date with departures."""
    return airports.compute_airport_day_offsets(
        *_load_flights_and_airports(spark, data_dir)
    )


def reject_bad_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights whose times cannot be converted to UTC, with the rejection reason."""
    flights, airport_zones = _load_flights_and_airports(spark, data_dir)
    _, rejected_df = events.quarantine_invalid_flights(
        flights, airport_zones, new_run_folder(spark, "checked")
    )
    return rejected_df.select("flight_id", REJECT_REASON)


def normalize_flight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid flights with their six time columns in UTC and both airports' UTC offsets."""
    return flight_times.normalize_flight_times(
        *_load_flights_and_airports(spark, data_dir)
    )


def normalize_wall_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert times to UTC using the offset in effect and flag differences from the midnight rule."""
    comparison_df = flight_times.compare_dst_rules(
        *_load_flights_and_airports(spark, data_dir)
    )
    return comparison_df.select("flight_id", *CLOCK_COLUMNS, "differs")


def audit_utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights whose UTC times conflict with their reported delays, with the discrepancies."""
    discrepancies_df = flight_times.audit_utc_times(
        normalize_flight_times(spark, data_dir)
    )
    return discrepancies_df.select("flight_id", "dep_gap", "arr_gap")


def repair_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid flights with each UTC timestamp's date inferred from the reported delays."""
    return flight_times.infer_utc_times_from_delays(
        *_load_flights_and_airports(spark, data_dir)
    )


def _build_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    flights, airport_zones = _load_flights_and_airports(spark, data_dir)
    return events.backfill_events(
        ensure_min_partitions(flights), airport_zones, new_run_folder(spark, "events")
    )


def backfill_flight_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill events for the entire flight table, numbered in chronological order."""
    return _build_event_table(spark, data_dir).select(
        "flight_id",
        "event_type",
        "event_time",
        "event_date",
        "event_no",
        *_EVENT_FIELDS,
    )


def events_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored events by type in three time ranges and return the decoded messages."""
    events_df = _build_event_table(spark, data_dir)
    output_dir = new_run_folder(spark, "feed")
    batches = []
    for range_no, (start, end) in enumerate(
        pairwise([None, *FEED_TIME_BOUNDARIES, None]), start=1
    ):
        messages_df = events.events_to_feed(
            events_df, start, end, f"{output_dir}/{range_no}"
        )
        batches.append(messages_df.withColumn("range_no", lit(range_no)))
    return with_column_evaluated_once(
        reduce(DataFrame.union, batches), "event", event_payload_struct()
    ).select(
        *("message_id", "range_no", "topic", "notify_time", "event_data"),
        *(f"event.{name}" for name in ("flight_id", *_EVENT_FIELDS)),
    )


def recent_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delays at each flight's origin and destination over the hour before take-off."""
    return recent_delays.compute_recent_airport_delays(
        normalize_flight_times(spark, data_dir)
    )


def archives_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build events from the raw archives and aggregate them by event type and UTC date."""
    events_df = events.archives_to_events(
        spark,
        read_table(spark, data_dir, "monthly_archives"),
        locate_airport_zones(spark, data_dir),
        new_run_folder(spark, "events"),
        run_id="initial",
    )
    event_date = utc_date(col("event_time")).alias("event_date")
    return events_df.groupBy("event_type", event_date).agg(
        count("*").alias("event_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.sum("distance").alias("distance_sum"),
    )


def decode_event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode feed payloads into typed columns, deduplicate, and add plain and ISO event times."""
    decoded_df = decode_payloads(
        ensure_min_partitions(read_table(spark, data_dir, "event_feed"))
    )
    event_time = col("event_time")
    time_columns = {
        "time_plain": format_timestamp(event_time, "plain"),
        "time_iso": format_timestamp(event_time, "iso"),
    }
    return (
        decoded_df.select("message_id", "readable", *PAYLOAD_FIELDS)
        .distinct()
        .withColumns(time_columns)
    )


def find_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are missing from the feed but implied by a later event."""
    return find_missing_events(
        ensure_min_partitions(read_table(spark, data_dir, "event_feed"))
    )
