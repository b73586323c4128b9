"""Encode, decode and route live event feed messages in batch or streaming DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    current_timestamp,
    from_json,
    get,
    lit,
    posexplode,
    try_element_at,
    when,
)

from blocktime.domain import EVENT_TYPES, REJECT_REASON
from blocktime.functions.clocks import parse_timestamp, format_timestamp
from blocktime.functions.json_values import (
    json_integer,
    json_number,
    to_json_payload,
    json_string,
)
from blocktime.functions.literals import array_literal
from blocktime.operators.events import event_stage
from blocktime.operators.json_objects import extract_fields
from blocktime.schemas import FLIGHT_EVENT_SCHEMA, to_ddl, uppercase_column_names

PAYLOAD_FIELDS = {
    "flight_id": json_integer,
    "carrier": json_string,
    "origin": json_string,
    "dest": json_string,
    "dep_delay": json_number,
    "taxi_out": json_number,
    "arr_delay": json_number,
    "distance": json_number,
    "event_time": json_string,
}

TOPICS = {name: f"{name}_topic" for name in EVENT_TYPES}

# The envelope attribute that holds the publish time.
PUBLISH_TIME_ATTRIBUTE = "EventTimeStamp"


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize event rows as feed messages, with ``received_at`` set to the event time."""
    return events.select(
        col("event_no").alias("message_id"),
        "event_type",
        col("event_time").alias("notify_time"),
        to_json_payload(["flight_id", *FLIGHT_EVENT_SCHEMA]).alias("event_data"),
        col("event_time").alias("received_at"),
    )


def event_payload_struct() -> Column:
    """Parse the ``event_data`` JSON written by :func:`encode_messages` into a struct."""
    schema = {"flight_id": "bigint", **FLIGHT_EVENT_SCHEMA}
    event = from_json(
        "event_data", to_ddl(uppercase_column_names(schema)), {"timeZone": "UTC"}
    )
    return event.cast(f"struct<{to_ddl(schema)}>")


def decode_payloads(
    messages: DataFrame, fields: Iterable[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Extract ``fields`` from the JSON payload in ``event_data`` and add a ``readable`` flag."""
    parsers = {name: PAYLOAD_FIELDS[name] for name in fields}
    decoded = extract_fields(messages, "event_data", parsers)
    if "event_time" in parsers:
        return decoded.withColumn("event_time", parse_timestamp(col("event_time")))
    return decoded


def assign_topics(messages: DataFrame, topics: Mapping[str, str]) -> DataFrame:
    """Add each message's ``topic`` by exact event type, or a ``reject_reason`` if unroutable."""
    topic_map = create_map(*(lit(item) for pair in topics.items() for item in pair))
    topic = try_element_at(topic_map, "event_type")
    reason = (
        when(col("event_type").isNull(), "missing_type")
        .when(topic.isNull(), "unmapped_type")
        .when(col("event_data").isNull(), "missing_payload")
    )
    return messages.withColumns(
        {"topic": when(reason.isNull(), topic), REJECT_REASON: reason}
    )


def build_envelopes(
    messages: DataFrame, topics: Mapping[str, str] = TOPICS, clock: Column | None = None
) -> DataFrame:
    """Wrap messages in envelopes with a ``topic``, UTF-8 ``payload`` and ``attributes``.

    The publish time comes from ``clock``, which defaults to the current timestamp. It is separate
    from the event time, which stays in the payload.
    """
    publish_time = format_timestamp(
        current_timestamp() if clock is None else clock, "iso"
    )
    return assign_topics(messages, topics).select(
        "message_id",
        "event_type",
        "topic",
        col("event_data").cast("binary").alias("payload"),
        create_map(lit(PUBLISH_TIME_ATTRIBUTE), publish_time).alias("attributes"),
        REJECT_REASON,
    )


def find_missing_events(messages: DataFrame) -> DataFrame:
    """Return one row per flight and ``missing_type`` that precedes its latest received stage.

    ``seen_type`` is the event type of that stage. ``noticed_at`` is when it was first received,
    which is the earliest time a resend can be requested.
    """
    stage = col("stage")
    event_types = array_literal(EVENT_TYPES, "string")
    flight_progress = (
        decode_payloads(
            messages.filter(col("event_type").isin(*EVENT_TYPES)), ["flight_id"]
        )
        .filter("flight_id IS NOT NULL")
        .groupBy("flight_id")
        .agg(
            F.max(event_stage(col("event_type"))).alias("furthest"),
            array(
                *(
                    F.min(when(col("event_type") == name, col("received_at")))
                    for name in EVENT_TYPES
                )
            ).alias("first_received"),
        )
    )
    return (
        flight_progress.select(
            "*", posexplode(event_types).alias("stage", "missing_type")
        )
        .filter((stage < col("furthest")) & get("first_received", stage).isNull())
        .select(
            "flight_id",
            "missing_type",
            get(event_types, "furthest").alias("seen_type"),
            get("first_received", "furthest").alias("noticed_at"),
        )
    )
