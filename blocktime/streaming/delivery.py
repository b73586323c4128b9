"""Streaming jobs that generate events and route them by type. Directories emulate broker topics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, map_entries, struct, transform
from pyspark.sql.streaming import StreamingQuery

from blocktime.domain import REJECT_REASON
from blocktime.operators.events import build_events_with_rejects
from blocktime.operators.feed import TOPICS, build_envelopes
from blocktime.schemas import TABLE_SCHEMAS, to_ddl
from blocktime.sinks.events import DESTINATION_COL, events_to_json_lines
from blocktime.sinks.quarantine import OUTCOME_COL, read_with_quarantine, with_outcome
from blocktime.sinks.topics import (
    DESTINATIONS,
    validate_destinations,
    create_destinations,
    with_destination,
)
from blocktime.sources.flight_lines import parse_flight_lines
from blocktime.streaming.runtime import (
    StreamOptions,
    start_file_sink,
    deduplicate_stream,
)

_ENVELOPE_SCHEMA = (
    "message_id bigint, event_type string, topic string, payload binary,"
    " attributes map<string, string>"
)


def stream_flight_events(
    lines: DataFrame,
    airports: DataFrame,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append events built from incoming flight lines to ``<output>/events``, as in the batch job.

    The query is stateless, so late data is never dropped.
    """
    events = events_to_json_lines(
        build_events_with_rejects(parse_flight_lines(lines), airports)
    )
    return start_file_sink(
        events, output, "events", options, DESTINATION_COL, file_format="text"
    )


def route_events(
    feed: DataFrame,
    output: str,
    destinations: Mapping[str, str] = DESTINATIONS,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Deduplicate messages and route them by event type, creating any missing destinations.

    Payloads are not parsed. A message without a destination or a payload goes to ``unrouted``,
    with a reject reason.
    """
    validate_destinations(destinations)
    create_destinations(feed.sparkSession, destinations, output)
    routed = with_destination(deduplicate_stream(feed, "message_id"), destinations)
    return start_file_sink(routed, output, "topics", options, "topic")


def read_topics(spark: SparkSession, output: str) -> DataFrame:
    """Read the delivered messages. Filtering on ``topic`` prunes the other partitions."""
    columns = {
        **TABLE_SCHEMAS["event_feed"],
        REJECT_REASON: "string",
        "topic": "string",
    }
    return spark.read.schema(to_ddl(columns)).parquet(f"{output}/topics")


def publish_envelopes(
    feed: DataFrame,
    output: str,
    topics: Mapping[str, str] = TOPICS,
    clock: Column | None = None,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Publish an envelope for every row of the feed, timestamped by ``clock`` or the wall clock.

    Rows without a topic or a payload are quarantined.
    """
    envelopes = with_outcome(build_envelopes(feed, topics, clock))
    return start_file_sink(
        envelopes, output, "envelopes", options, OUTCOME_COL, "topic"
    )


def read_envelopes(spark: SparkSession, output: str) -> DataFrame:
    """Read the published and quarantined envelopes."""
    return read_with_quarantine(spark, f"{output}/envelopes", _ENVELOPE_SCHEMA)


def to_kafka_records(envelopes: DataFrame) -> DataFrame:
    """Convert publishable envelopes to the schema expected by Spark's Kafka sink."""
    headers = transform(
        map_entries("attributes"),
        lambda entry: struct(
            entry.key.alias("key"), entry.value.cast("binary").alias("value")
        ),
    )
    return envelopes.filter("topic IS NOT NULL").select(
        "topic",
        col("message_id").cast("string").alias("key"),
        col("payload").alias("value"),
        headers.alias("headers"),
    )
