"""Batch jobs that convert flight reports to UTC events."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession

from blocktime import storage
from blocktime.domain import EVENT_TYPES, MASKED_FIELDS
from blocktime.jobs.ingest import (
    ArchiveSource,
    ingest_monthly_archives,
    read_ingested_flights,
)
from blocktime.jobs.stages import run_stages
from blocktime.operators.airports import ZONE_COLUMNS
from blocktime.operators.events import build_events_with_rejects, expand_events
from blocktime.operators.feed import encode_messages
from blocktime.operators.flight_times import validate_flights, normalize_flight_times
from blocktime.operators.frames import ensure_min_partitions
from blocktime.session import session_settings
from blocktime.sinks.events import (
    filter_events_between,
    read_event_files,
    write_event_files,
    write_event_table,
)
from blocktime.sinks.files import write_parquet
from blocktime.sinks.quarantine import (
    filter_accepted,
    filter_quarantined,
    write_with_quarantine,
)
from blocktime.sinks.topics import (
    DESTINATIONS,
    UNROUTED,
    validate_destinations,
    create_destinations,
    write_topics,
)
from blocktime.sources.airports import read_airports_with_timezones
from blocktime.sources.flight_lines import parse_flight_lines, read_json_lines

# Use small splits: stored flights expand about 40x into events, which a task buffers to shuffle.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


def flights_to_events(
    spark: SparkSession,
    flights_path: str,
    airports_path: str,
    zones_path: str,
    output: str,
    wrapped: bool = False,
) -> DataFrame:
    """Convert JSON-lines flight files to JSON-lines events, and read the events back.

    Malformed lines and rejected flights are quarantined in the same pass. The input is shuffled
    only if it has too few partitions for the available cores. For ``wrapped``, see
    :func:`~blocktime.sources.flight_lines.read_json_lines`.
    """
    airports_df = read_airports_with_timezones(spark, airports_path, zones_path)
    flights_df = parse_flight_lines(
        ensure_min_partitions(read_json_lines(spark.read, flights_path, wrapped))
    )
    write_event_files(
        build_events_with_rejects(flights_df, airports_df), f"{output}/events"
    )
    return read_event_files(spark, f"{output}/events", {"line_id": "bigint"})


def quarantine_invalid_flights(
    flights_df: DataFrame, airports_df: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Validate flights for UTC conversion, then write and return accepted and quarantined rows."""
    validated_df = validate_flights(flights_df, airports_df).drop(*ZONE_COLUMNS)
    written_df = write_with_quarantine(validated_df, f"{output}/checked_flights")
    return filter_accepted(written_df), filter_quarantined(written_df)


def backfill_events(
    flights_df: DataFrame,
    airports_df: DataFrame,
    output: str,
    masks: Mapping[str, Sequence[str]] = MASKED_FIELDS,
) -> DataFrame:
    """Build and return the time-ordered event table for an entire flight table."""
    events_df = expand_events(normalize_flight_times(flights_df, airports_df))
    with session_settings(flights_df.sparkSession, _SMALL_SPLIT_CONF):
        return write_event_table(events_df, f"{output}/event_table", masks=masks)


def export_feed(
    events_df: DataFrame, start: datetime | None, end: datetime | None, output: str
) -> DataFrame:
    """Write a time range of historical events as an ``event_feed`` table, and return it.

    Every streaming job can read the output folder, so historical events can be replayed for
    publishing or monitoring just like live ones.
    """
    messages_df = encode_messages(filter_events_between(events_df, start, end))
    return write_parquet(messages_df, f"{output}/event_feed.parquet")


def events_to_feed(
    events_df: DataFrame,
    start: datetime | None,
    end: datetime | None,
    output: str,
    destinations: Mapping[str, str] = DESTINATIONS,
) -> DataFrame:
    """Route a time range of stored events by event type, and read the messages back.

    The job is a pruned scan and a write, with no shuffle, sort or state. A rerun overwrites the
    output. ``delivered.json`` reports the number of messages delivered per event type.
    """
    spark = events_df.sparkSession
    observation = Observation()
    validate_destinations(destinations)
    messages_df = encode_messages(filter_events_between(events_df, start, end))
    written_df = write_topics(messages_df, destinations, output, observation)
    create_destinations(spark, destinations, output)
    counts = {name: count for name, count in observation.get.items() if count}
    report = dict.fromkeys(EVENT_TYPES, 0) | counts
    storage.write_json(spark, f"{output}/delivered.json", report)
    return written_df


def archives_to_events(
    spark: SparkSession,
    archives: ArchiveSource,
    airports_df: DataFrame,
    output: str,
    run_id: str,
) -> DataFrame:
    """Ingest archives, write their events by event type, and read the events back.

    Rerunning with the same ``run_id`` skips completed stages.
    """

    def write_events() -> None:
        flights_df = read_ingested_flights(spark, output).drop("year", "month")
        write_event_files(
            build_events_with_rejects(flights_df, airports_df), f"{output}/events"
        )

    run_stages(
        spark,
        output,
        run_id,
        ingest=lambda: ingest_monthly_archives(spark, archives, output),
        events=write_events,
    )
    return read_event_files(spark, f"{output}/events", {"archive_id": "bigint"})
