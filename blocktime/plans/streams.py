"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from blocktime.jobs.decisions import read_decision_table
from blocktime.jobs.ingest import read_ingested_flights
from blocktime.operators.airports import compute_route_distances
from blocktime.operators.decision_table import DECISION_TABLE_SCHEMA
from blocktime.operators.feed import PUBLISH_TIME_ATTRIBUTE
from blocktime.plans.ingest import compute_totals_by_archive
from blocktime.plans.inputs import DEEP_MODEL, LOGISTIC_MODEL, load_saved_model
from blocktime.session import new_run_folder
from blocktime.sinks.quarantine import filter_accepted
from blocktime.sources.tables import read_table, stream_table
from blocktime.streaming import advice, delivery, loading, monitoring
from blocktime.streaming.runtime import StreamOptions, await_queries


def available_now_options(spark: SparkSession) -> StreamOptions:
    """Return options for an available-now run, with one state partition per available core."""
    return StreamOptions(
        interval=None, state_partitions=spark.sparkContext.defaultParallelism
    )


def route_events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the feed by event type and return each distinct message with its destination topic."""
    feed = stream_table(spark, data_dir, "event_feed")
    output_dir = new_run_folder(spark, "topics")
    await_queries(
        delivery.route_events(feed, output_dir, options=available_now_options(spark))
    )
    delivered = delivery.read_topics(spark, output_dir)
    return delivered.select("message_id", "topic", "notify_time", "event_data")


def publish_event_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed as message envelopes, using ``received_at`` as the publish time."""
    feed = stream_table(spark, data_dir, "event_feed")
    output_dir = new_run_folder(spark, "envelopes")
    publish_time = col("received_at")
    await_queries(
        delivery.publish_envelopes(
            feed, output_dir, clock=publish_time, options=available_now_options(spark)
        )
    )
    return filter_accepted(delivery.read_envelopes(spark, output_dir)).select(
        "message_id",
        "topic",
        col("payload").cast("string").alias("payload_text"),
        octet_length("payload").alias("payload_bytes"),
        col("attributes")[PUBLISH_TIME_ATTRIBUTE].alias("event_time_stamp"),
    )


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archives into a flight table and return control totals per archive path."""
    output_dir = new_run_folder(spark, "ingest")
    archives = stream_table(spark, data_dir, "monthly_archives")
    await_queries(
        loading.ingest_archives(archives, output_dir, available_now_options(spark))
    )
    archive_paths = (
        loading.archive_catalog(spark, output_dir)
        .read()
        .select("archive_id", "file_path")
    )
    totals = compute_totals_by_archive(read_ingested_flights(spark, output_dir))
    return totals.join(archive_paths, "archive_id").select("file_path", *totals.columns)


def stream_decision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact decision table incrementally from a stream of flights."""
    flights = stream_table(spark, data_dir, "flights")
    output_dir = new_run_folder(spark, "decisions")
    train_days = read_table(spark, data_dir, "traindays")
    await_queries(
        loading.maintain_decision_table(
            flights, train_days, output_dir, available_now_options(spark)
        )
    )
    return read_decision_table(spark, output_dir, DECISION_TABLE_SCHEMA)


def stream_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response, with a meeting recommendation, per valid request in the stream."""
    requests = stream_table(spark, data_dir, "score_requests")
    model = load_saved_model(spark, data_dir, DEEP_MODEL)
    output_dir = new_run_folder(spark, "answers")
    await_queries(
        advice.serve_predictions(
            requests, model, output_dir, available_now_options(spark)
        )
    )
    return filter_accepted(advice.read_responses(spark, output_dir))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed volume, duplicate deliveries and lateness per hour and event type."""
    feed = stream_table(spark, data_dir, "event_feed")
    output_dir = new_run_folder(spark, "health")
    await_queries(
        monitoring.monitor_feed(feed, output_dir, available_now_options(spark))
    )
    return (
        monitoring.feed_health_table(spark, output_dir)
        .read()
        .select(*monitoring.FEED_HEALTH_COLUMNS)
    )


def stream_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of every flight in the feed."""
    feed = stream_table(spark, data_dir, "event_feed")
    output_dir = new_run_folder(spark, "status")
    await_queries(
        monitoring.track_flight_status(feed, output_dir, available_now_options(spark))
    )
    statuses = monitoring.flight_status_table(spark, output_dir).read()
    return filter_accepted(statuses).select(*monitoring.FLIGHT_STATUS_COLUMNS)


def stream_airport_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and maximum departure delay per airport over one-hour sliding windows."""
    feed = stream_table(spark, data_dir, "event_feed")
    output_dir = new_run_folder(spark, "windows")
    await_queries(
        *monitoring.track_airport_delays(feed, output_dir, available_now_options(spark))
    )
    return (
        monitoring.delay_window_table(spark, output_dir)
        .read()
        .select(*monitoring.DELAY_WINDOW_COLUMNS)
    )


def stream_meeting_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a meeting recommendation per wheels-off message, using data known at that time."""
    feed = stream_table(spark, data_dir, "event_feed")
    output_dir = new_run_folder(spark, "alerts")
    routes = compute_route_distances(read_table(spark, data_dir, "flights"))
    model = load_saved_model(spark, data_dir, LOGISTIC_MODEL)
    await_queries(
        advice.alert_travellers(
            feed, routes, model, output_dir, available_now_options(spark)
        )
    )
    return advice.read_alerts(spark, output_dir)


def stream_alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each wheels-off recommendation against the flight's actual arrival."""
    feed = stream_table(spark, data_dir, "event_feed")
    output_dir = new_run_folder(spark, "outcomes")
    routes = compute_route_distances(read_table(spark, data_dir, "flights"))
    model = load_saved_model(spark, data_dir, LOGISTIC_MODEL)
    await_queries(
        advice.track_alert_outcomes(
            feed, routes, model, output_dir, available_now_options(spark)
        )
    )
    return (
        advice.outcome_table(spark, output_dir)
        .read()
        .select(*advice.ALERT_OUTCOME_COLUMNS)
    )
