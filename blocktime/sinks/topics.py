"""Sink that routes messages by event type. Directories under ``<output>/topics`` act as topics."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, when

from blocktime import storage
from blocktime.domain import EVENT_TYPES
from blocktime.operators.feed import assign_topics
from blocktime.session import session_settings
from blocktime.sinks.files import write_compact_parquet

DESTINATIONS = {name: name for name in EVENT_TYPES}
UNROUTED = "unrouted"


def validate_destinations(destinations: Mapping[str, str]) -> None:
    """Raise ``ValueError`` if a topic name is reserved or is not a safe directory name."""
    for topic in destinations.values():
        if topic == UNROUTED or not re.fullmatch(r"[\w.-]+", topic, re.ASCII):
            raise ValueError(f"{topic!r} cannot be the name of a destination")


def create_destinations(
    spark: SparkSession, destinations: Mapping[str, str], output_path: str
) -> None:
    """Create any missing topic directories."""
    for topic in (*destinations.values(), UNROUTED):
        storage.make_folder(spark, f"{output_path}/topics/topic={topic}")


def with_destination(messages: DataFrame, destinations: Mapping[str, str]) -> DataFrame:
    """Add a ``topic`` column, set to ``unrouted`` for messages with a ``reject_reason``."""
    return assign_topics(messages, destinations).fillna({"topic": UNROUTED})


def write_topics(
    messages: DataFrame,
    destinations: Mapping[str, str],
    output_path: str,
    delivery_metrics: Observation | None = None,
) -> DataFrame:
    """Overwrite the topics with the given messages, then read back and return the output.

    Each task keeps one file open per topic to avoid sorting payloads by topic.
    The same write records the delivered message count per event type in ``delivery_metrics``.
    """
    routed_df = with_destination(messages, destinations)
    time_cols = ["notify_time", "received_at"]
    if delivery_metrics is not None:
        delivered_type = when(col("topic") != UNROUTED, col("event_type"))
        event_types = sorted({*EVENT_TYPES, *destinations})
        counts = [count_if(delivered_type == name).alias(name) for name in event_types]
        routed_df = routed_df.observe(delivery_metrics, *counts)
    topics = {*destinations.values(), UNROUTED}
    # Spark falls back to a sort-based write as soon as the number of open files reaches this limit.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(len(topics) + 1)}
    with session_settings(messages.sparkSession, writer_conf):
        return write_compact_parquet(
            routed_df, f"{output_path}/topics", "topic", rising=time_cols
        )
