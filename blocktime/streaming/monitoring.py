"""Streaming jobs that maintain monitoring tables for the live feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from blocktime.domain import EVENT_TYPES, REJECT_REASON
from blocktime.functions.clocks import seconds_between, utc_date
from blocktime.operators.events import event_stage
from blocktime.operators.feed import decode_payloads
from blocktime.sinks.changes import ChangeLog
from blocktime.sinks.quarantine import OUTCOME_COL, with_outcome
from blocktime.sinks.tables import PartitionedTable
from blocktime.streaming.runtime import (
    StreamOptions,
    start_file_sink,
    deduplicate_stream,
    start_foreach_batch,
    upsert_batches,
)

# A message is late if it is received more than this long after its event time.
LATE_THRESHOLD_SECONDS = 3600

FEED_HEALTH_COLUMNS = {
    "hour_start": "timestamp",
    "topic": "string",
    "deliveries": "bigint",
    "messages": "bigint",
    "untimed": "bigint",
    "late": "bigint",
    "max_lag_seconds": "double",
}

FLIGHT_STATUS_COLUMNS = {
    "flight_id": "bigint",
    "status": "string",
    "status_time": "timestamp",
    "origin": "string",
    "dest": "string",
    "dep_delay": "double",
    "arr_delay": "double",
}

DELAY_WINDOW_COLUMNS = {
    "origin": "string",
    "window_start": "timestamp",
    "departures": "bigint",
    "mean_dep_delay": "double",
    "max_dep_delay": "double",
}


def _lag_seconds() -> Column:
    return seconds_between(col("notify_time"), col("received_at"))


def feed_health_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the output table of :func:`monitor_feed`, partitioned by UTC day."""
    columns = {**FEED_HEALTH_COLUMNS, "day": "date"}
    return PartitionedTable(spark, f"{output}/feed_health", columns, ("day",))


def monitor_feed(
    feed: DataFrame, output: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Track feed volume, duplicates and lateness by hour received and event type."""
    event_type = col("event_type")
    deliveries = feed.select(
        "message_id",
        "received_at",
        when(event_type.isin(*EVENT_TYPES), event_type)
        .otherwise("other")
        .alias("topic"),
        _lag_seconds().alias("lag"),
    )
    # Streaming does not support distinct counts, so union in one flagged row per unique message.
    messages = deduplicate_stream(deliveries, "message_id")
    is_message = col("is_message")
    lag = col("lag")
    metrics = (
        deliveries.withColumn("is_message", lit(False))
        .unionByName(messages.withColumn("is_message", lit(True)))
        .groupBy(window("received_at", "1 hour"), "topic")
        .agg(
            count_if(~is_message).alias("deliveries"),
            count_if(is_message).alias("messages"),
            count_if(is_message & lag.isNull()).alias("untimed"),
            count_if(is_message & (lag > LATE_THRESHOLD_SECONDS)).alias("late"),
            F.max(lag).alias("max_lag_seconds"),
        )
        .withColumns(
            {"hour_start": col("window.start"), "day": utc_date(col("window.start"))}
        )
    )
    table = feed_health_table(feed.sparkSession, output)
    return upsert_batches(
        metrics, table, options, ["hour_start", "topic"], order=["deliveries"]
    )


def flight_status_table(spark: SparkSession, output: str) -> ChangeLog:
    """Return the output table of :func:`track_flight_status`, including quarantined messages."""
    columns = {
        **FLIGHT_STATUS_COLUMNS,
        "stage": "int",
        "received_at": "timestamp",
        "message_id": "bigint",
        "rejected_id": "bigint",
        "rejected_text": "string",
        REJECT_REASON: "string",
        OUTCOME_COL: "string",
    }
    keys = [OUTCOME_COL, "flight_id", "rejected_id"]
    order = ["stage", "received_at", "message_id"]
    return ChangeLog(spark, f"{output}/flight_status", columns, keys, order)


def track_flight_status(
    feed: DataFrame, output: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Track each flight's highest stage, so a late ``departed`` never overwrites ``arrived``.

    Among events of the same type, the last one received is kept. The table is the only state, and
    upserts are idempotent. Each batch writes one row per flight it contains.
    """
    reason = (
        when(col("stage") < 0, "unknown_type")
        .when(~col("readable"), "unreadable_payload")
        .when(col("flight_id").isNull(), "missing_flight_id")
    )
    is_rejected = col(REJECT_REASON).isNotNull()
    messages = (
        decode_payloads(feed, ["flight_id", "origin", "dest", "dep_delay", "arr_delay"])
        .withColumnsRenamed({"event_type": "status", "notify_time": "status_time"})
        .withColumn("stage", event_stage(col("status")))
        .withColumn(REJECT_REASON, reason)
        .withColumn("rejected_id", when(is_rejected, col("message_id")))
        .withColumn("rejected_text", when(is_rejected, col("event_data")))
    )
    table = flight_status_table(feed.sparkSession, output)
    changes = with_outcome(messages).select(*table.columns)
    return start_foreach_batch(changes, output, "flight_status", options, table.upsert)


def delay_window_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the output table of :func:`track_airport_delays`, partitioned by UTC day."""
    columns = {**DELAY_WINDOW_COLUMNS, "day": "date"}
    return PartitionedTable(spark, f"{output}/delay_windows", columns, ("day",))


def track_airport_delays(
    feed: DataFrame,
    output: str,
    options: StreamOptions = StreamOptions(),
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> list[StreamingQuery]:
    """Track the mean and maximum departure delay of each airport over sliding windows.

    A second query appends late departure messages to ``<output>/too_late``. Lateness is based on
    each message's event and receipt times, not a watermark, so it does not depend on batch size.
    """

    def get_departures(lag_filter: Column) -> DataFrame:
        decoded = decode_payloads(
            feed.filter((col("event_type") == "departed") & lag_filter),
            ["origin", "dep_delay"],
        )
        valid = decoded.filter("origin IS NOT NULL AND dep_delay IS NOT NULL").select(
            "message_id", "notify_time", "received_at", "origin", "dep_delay"
        )
        return deduplicate_stream(valid, "message_id")

    start = col("window.start")
    metrics = (
        get_departures(_lag_seconds() <= LATE_THRESHOLD_SECONDS)
        .groupBy("origin", window("notify_time", length, slide))
        .agg(
            count("*").alias("departures"),
            avg("dep_delay").alias("mean_dep_delay"),
            F.max("dep_delay").alias("max_dep_delay"),
        )
        .withColumns({"window_start": start, "day": utc_date(start)})
    )
    table = delay_window_table(feed.sparkSession, output)
    return [
        upsert_batches(
            metrics, table, options, ["origin", "window_start"], order=["departures"]
        ),
        start_file_sink(
            get_departures(_lag_seconds() > LATE_THRESHOLD_SECONDS),
            output,
            "too_late",
            options,
        ),
    ]
