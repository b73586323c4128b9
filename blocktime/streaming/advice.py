"""Streaming jobs that serve predictions, alert travellers and evaluate alerts against arrivals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from blocktime.functions.clocks import SECONDS_PER_DAY
from blocktime.models.model import Model
from blocktime.models.scoring import (
    add_cancel_decision,
    score_requests,
    predict_probability,
)
from blocktime.operators.feed import decode_payloads
from blocktime.operators.frames import broadcast_if_small, cached, split_generated_code
from blocktime.operators.outcomes import match_arrivals
from blocktime.schemas import to_ddl
from blocktime.sinks.changes import ChangeLog
from blocktime.sinks.quarantine import OUTCOME_COL, read_with_quarantine, with_outcome
from blocktime.sources.requests import validate_requests
from blocktime.streaming.runtime import (
    StreamOptions,
    start_file_sink,
    deduplicate_stream,
    start_foreach_batch,
)

ALERT_COLUMNS = {
    "message_id": "bigint",
    "flight_id": "bigint",
    "distance": "double",
    "probability": "double",
    "cancel_meeting": "boolean",
}

ALERT_OUTCOME_COLUMNS = {
    "message_id": "bigint",
    "flight_id": "bigint",
    "cancel_meeting": "boolean",
    "arr_delay": "double",
    "outcome": "string",
}

# Columns persisted for alerts and arrivals, so they can be matched whichever is received first.
_TRACKED_MESSAGE_COLUMNS = {
    "message_id": "bigint",
    "flight_id": "bigint",
    "notify_time": "timestamp",
    "received_at": "timestamp",
    "cancel_meeting": "boolean",
    "arr_delay": "double",
}

_RESPONSE_SCHEMA = "request_id bigint, received_at timestamp, probability double, cancel_meeting boolean"


def serve_predictions(
    requests: DataFrame,
    model: Model,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Score each request once, deduplicating retries and quarantining invalid requests."""
    responses = score_requests(
        deduplicate_stream(validate_requests(requests), "request_id"), model
    )
    return start_file_sink(
        with_outcome(responses), output, "answers", options, OUTCOME_COL
    )


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the scored and quarantined requests."""
    return read_with_quarantine(spark, f"{output}/answers", _RESPONSE_SCHEMA)


def _parse_flight_messages(feed: DataFrame, *event_types: str) -> DataFrame:
    """Parse payloads of the given event types into columns, dropping rows without a flight ID."""
    fields = ["flight_id", "origin", "dest", "dep_delay", "taxi_out", "arr_delay"]
    decoded = decode_payloads(feed.filter(col("event_type").isin(*event_types)), fields)
    projected = decoded.select(
        "message_id", "event_type", "notify_time", "received_at", *fields
    )
    return split_generated_code(projected).filter("flight_id IS NOT NULL")


def _score_messages(messages: DataFrame, routes: DataFrame, model: Model) -> DataFrame:
    enriched = messages.join(broadcast_if_small(routes), ["origin", "dest"], "left")
    return add_cancel_decision(predict_probability(enriched, model))


def alert_travellers(
    feed: DataFrame,
    routes: DataFrame,
    model: Model,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append a ``cancel_meeting`` decision for each wheels-off message, using a logistic model.

    These events omit the distance, so it is looked up in ``routes``, which has one row per
    ``origin`` and ``dest`` and is read once at startup. The decision is null for unknown routes.
    """
    takeoffs = _parse_flight_messages(feed, "wheelsoff").dropna(
        subset=["dep_delay", "taxi_out"]
    )
    alerts = _score_messages(deduplicate_stream(takeoffs, "message_id"), routes, model)
    return start_file_sink(alerts.select(*ALERT_COLUMNS), output, "alerts", options)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written so far."""
    return spark.read.schema(to_ddl(ALERT_COLUMNS)).parquet(f"{output}/alerts")


def outcome_table(spark: SparkSession, output: str) -> ChangeLog:
    """Return the output table of :func:`track_alert_outcomes`, with each outcome's ``batch``."""
    columns = {**ALERT_OUTCOME_COLUMNS, "batch": "bigint"}
    return ChangeLog(
        spark, f"{output}/alert_outcomes", columns, ["message_id"], ["batch"]
    )


def track_alert_outcomes(
    feed: DataFrame,
    routes: DataFrame,
    model: Model,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Track whether each alert from :func:`alert_travellers` was correct, given the actual arrival.

    A stream-stream join cannot update an outcome when an arrival is corrected. Instead, each batch
    is upserted into a narrow message table, and only the alerts it can affect are re-evaluated:
    those for the batch's flights, up to a day before its events.
    """
    event_type = col("event_type")
    messages = (
        _score_messages(
            _parse_flight_messages(feed, "wheelsoff", "arrived"), routes, model
        )
        .withColumn(
            "cancel_meeting", when(event_type == "wheelsoff", col("cancel_meeting"))
        )
        .withColumn("arr_delay", when(event_type == "arrived", col("arr_delay")))
        .filter("cancel_meeting IS NOT NULL OR arr_delay IS NOT NULL")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            _upsert_outcomes(batch_df, batch_id, output)

    return start_foreach_batch(
        messages.select(*_TRACKED_MESSAGE_COLUMNS),
        output,
        "alert_outcomes",
        options,
        process_batch,
    )


def _upsert_outcomes(batch_df: DataFrame, batch_id: int, output: str) -> None:
    spark = batch_df.sparkSession
    event_time = col("notify_time")
    path = f"{output}/tracked_messages"
    keys, order = ["message_id"], ["received_at"]
    message_log = ChangeLog(
        spark, path, _TRACKED_MESSAGE_COLUMNS, keys, order, sort_by=["notify_time"]
    )
    message_log.upsert(batch_df, batch_id)
    start, end = batch_df.agg(
        F.min(unix_seconds(event_time)), F.max(unix_seconds(event_time)) + 1
    ).first()

    def offset_timestamp(seconds: int | None, days: int) -> Column:
        return timestamp_seconds(lit(seconds).cast("bigint") + days * SECONDS_PER_DAY)

    # Alerts issued after the batch's last event cannot match any of its arrivals.
    is_needed = (event_time < offset_timestamp(end, 0)) | col("arr_delay").isNotNull()
    in_range = event_time.isNull() | (
        event_time.between(offset_timestamp(start, -1), offset_timestamp(end, 1))
        & is_needed
    )
    flight_ids = broadcast_if_small(batch_df.select("flight_id").distinct())
    related = message_log.read(
        lambda df: df.filter(in_range).join(flight_ids, "flight_id", "semi")
    )
    outcomes = match_arrivals(related).withColumn("batch", lit(batch_id).cast("bigint"))
    outcome_table(spark, output).upsert(outcomes, batch_id)
