"""Streaming job tests using shuffled input batches, a restart after each and one batch replay."""

import json
import random
import re
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from blocktime.jobs.decisions import read_decision_table
from blocktime.models.model import build_logistic_model
from blocktime.operators.airports import compute_route_distances
from blocktime.operators.feed import build_envelopes
from blocktime.operators.frames import create_local_dataframe
from blocktime.operators.outcomes import match_arrivals
from blocktime.plans import decisions_sql, streams_sql
from blocktime.plans.inputs import load_saved_model
from blocktime.sinks.quarantine import filter_accepted, filter_quarantined
from blocktime.sources.tables import read_table, stream_table
from blocktime.streaming import advice, delivery, loading, monitoring
from blocktime.streaming.runtime import (
    StreamOptions,
    start_foreach_batch,
    await_queries,
)
from tests.builders import append_table_file
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_records,
    rows,
    make_table,
    utc,
)

RUN_ONCE = StreamOptions(interval=None, state_partitions=2)
NOON = utc("2023-11-03 12:00")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run_in_deliveries(spark, sample_dir, tmp_path, output):
    def run(table_name, *jobs, **job_kwargs):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
        for batch_index, row_indices in enumerate(np.array_split(shuffled_indices, 3)):
            if batch_index == 2:
                # Simulate a crash after the output is written but before the checkpoint commit.
                for commit_file in tmp_path.glob("out/checkpoints/*/commits/*1*"):
                    commit_file.unlink()
            append_table_file(tmp_path, table_name, table.take(row_indices))
            for job in jobs:
                stream = stream_table(spark, str(tmp_path), table_name)
                queries = job(stream, output=output, options=RUN_ONCE, **job_kwargs)
                await_queries(*(queries if isinstance(queries, list) else [queries]))

    return run


def test_routing(spark, sample_dir, run_in_deliveries, output):
    run_in_deliveries("event_feed", delivery.route_events)
    topics = delivery.read_topics(spark, output)
    delivered = topics.select("message_id", "topic", "notify_time", "event_data")
    assert_matches_sql(delivered, streams_sql.ROUTED_MESSAGES, sample_dir)
    reasons = topics.filter("topic = 'unrouted'").select("reject_reason").distinct()
    assert_rows(reasons, [("missing_payload",), ("missing_type",), ("unmapped_type",)])


def test_publishing(spark, sample_dir, run_in_deliveries, output):
    start_time = f"{datetime.now(UTC):%FT%T}"
    run_in_deliveries("event_feed", delivery.publish_envelopes)
    envelopes = delivery.read_envelopes(spark, output)
    assert envelopes.count() == read_table(spark, sample_dir, "event_feed").count()
    payload_text = col("payload").cast("string").alias("payload_text")
    published = filter_accepted(envelopes).select("message_id", "topic", payload_text)
    expected_sql = f"SELECT message_id, topic, payload_text FROM ({streams_sql.PUBLISHED_ENVELOPES})"
    assert_matches_sql(published, expected_sql, sample_dir)
    for (timestamp,) in rows(
        envelopes.select(col("attributes")["EventTimeStamp"]).distinct()
    ):
        assert (
            re.fullmatch(r"[\d-]{10}T[\d:]{8}\.\d{6}Z", timestamp)
            and timestamp >= start_time
        )


def test_feed_health(spark, sample_dir, run_in_deliveries, output):
    run_in_deliveries("event_feed", monitoring.monitor_feed)
    table = (
        monitoring.feed_health_table(spark, output)
        .read()
        .select(*monitoring.FEED_HEALTH_COLUMNS)
    )
    assert_matches_sql(table, streams_sql.FEED_HEALTH, sample_dir)


def test_flight_status(spark, sample_dir, run_in_deliveries, output):
    run_in_deliveries("event_feed", monitoring.track_flight_status)
    table = monitoring.flight_status_table(spark, output).read()
    status = filter_accepted(table).select(*monitoring.FLIGHT_STATUS_COLUMNS)
    assert_matches_sql(status, streams_sql.FLIGHT_STATUS, sample_dir)
    quarantined = rows(filter_quarantined(table).select("message_id", "reject_reason"))
    assert len(dict(quarantined)) == len(quarantined)
    reasons = {reason for _, reason in quarantined}
    assert reasons == {"unknown_type", "unreadable_payload", "missing_flight_id"}


def test_airport_delays(spark, sample_dir, run_in_deliveries, output):
    run_in_deliveries("event_feed", monitoring.track_airport_delays)
    table = (
        monitoring.delay_window_table(spark, output)
        .read()
        .select(*monitoring.DELAY_WINDOW_COLUMNS)
    )
    assert_matches_sql(table, streams_sql.AIRPORT_DELAY_WINDOWS, sample_dir)
    late_events = collect_records(spark.read.parquet(f"{output}/too_late"))
    assert len({row["message_id"] for row in late_events}) == len(late_events) > 0
    assert all(
        row["received_at"] - row["notify_time"] > timedelta(hours=1)
        for row in late_events
    )


def test_alerts_and_outcomes(spark, sample_dir, run_in_deliveries, output):
    routes = compute_route_distances(read_table(spark, sample_dir, "flights"))
    model = load_saved_model(spark, sample_dir, "logistic")
    jobs = advice.alert_travellers, advice.track_alert_outcomes
    run_in_deliveries("event_feed", *jobs, routes=routes, model=model)
    assert_matches_sql(
        advice.read_alerts(spark, output), streams_sql.MEETING_ALERTS, sample_dir
    )
    outcomes = (
        advice.outcome_table(spark, output).read().select(*advice.ALERT_OUTCOME_COLUMNS)
    )
    assert_matches_sql(outcomes, streams_sql.ALERT_OUTCOMES, sample_dir)


def test_predictions(spark, sample_dir, run_in_deliveries, output):
    model = load_saved_model(spark, sample_dir, "deep_10")
    run_in_deliveries("score_requests", advice.serve_predictions, model=model)
    responses = advice.read_responses(spark, output)
    assert_matches_sql(
        filter_accepted(responses), streams_sql.SCORED_REQUESTS, sample_dir
    )
    request_ids_sql = "SELECT DISTINCT request_id FROM score_requests"
    assert_matches_sql(responses.select("request_id"), request_ids_sql, sample_dir)


def test_decision_table(spark, sample_dir, run_in_deliveries, output):
    traindays = read_table(spark, sample_dir, "traindays")
    run_in_deliveries("flights", loading.maintain_decision_table, traindays=traindays)
    table = read_decision_table(spark, output)
    assert_matches_sql(table, decisions_sql.EXACT_DECISION_TABLE, sample_dir)


def _make_feed_stream(spark, tmp_path, *messages):
    departure = {
        "event_type": "departed",
        "event_data": '{"ORIGIN": "", "DEP_DELAY": 4}',
    }
    records = (
        {"notify_time": NOON, "received_at": NOON} | departure | message
        for message in messages
    )
    append_table_file(
        tmp_path, "event_feed", make_table(spark, "event_feed", records).toArrow()
    )
    return stream_table(spark, str(tmp_path), "event_feed")


def test_routing_deduplicates_before_shuffle(spark, tmp_path, output):
    feed = _make_feed_stream(
        spark, tmp_path, *[{"message_id": 1}] * 5000, {"message_id": 2}
    )
    query = delivery.route_events(
        feed, output, {"departed": "left", "arrived": "landed"}, RUN_ONCE
    )
    await_queries(query)
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )
    delivered = delivery.read_topics(spark, output).select("message_id", "topic")
    assert_rows(delivered, [(1, "left"), (2, "left")])
    assert (tmp_path / "out" / "topics" / "topic=landed").is_dir()
    with pytest.raises(ValueError, match="name of a destination"):
        delivery.route_events(feed, output, {"departed": "../elsewhere"})


def test_routing_deduplicates_redelivery_with_later_received_at(
    spark, tmp_path, output
):
    for received_at in (NOON, NOON + timedelta(hours=5)):
        feed = _make_feed_stream(
            spark, tmp_path, {"message_id": 1, "received_at": received_at}
        )
        await_queries(delivery.route_events(feed, output, options=RUN_ONCE))
    assert_rows(delivery.read_topics(spark, output).select("received_at"), [(NOON,)])


def test_routing_does_not_drop_late_messages(spark, tmp_path, output):
    last_year = dict.fromkeys(
        ["notify_time", "received_at"], NOON - timedelta(days=365)
    )
    late_messages = [
        {"message_id": 2} | last_year,
        {"message_id": 3, "event_type": None} | last_year,
    ]
    for messages in ([{"message_id": 1}], late_messages):
        await_queries(
            delivery.route_events(
                _make_feed_stream(spark, tmp_path, *messages), output, options=RUN_ONCE
            )
        )
    delivered = delivery.read_topics(spark, output).select("message_id", "topic")
    assert_rows(delivered, [(1, "departed"), (2, "departed"), (3, "unrouted")])


@pytest.mark.parametrize("id_step", [1, 2**40 + 2**20])
def test_small_batch_has_low_write_amplification(spark, tmp_path, output, id_step):
    routes = create_local_dataframe(
        spark, [("A", "B", 1.0)], "origin string, dest string, distance double"
    )
    base_payload = {
        "ORIGIN": "A",
        "DEST": "B",
        "DEP_DELAY": 0,
        "TAXI_OUT": 0,
        "ARR_DELAY": 0,
    }

    def make_message(message_id, flight_index, event_type, offset_hours=0):
        payload = json.dumps(base_payload | {"FLIGHT_ID": flight_index * id_step})
        fields = {
            "message_id": message_id,
            "event_type": event_type,
            "event_data": payload,
        }
        return fields | {"notify_time": NOON + timedelta(hours=offset_hours)}

    def run_batch(*messages):
        feed = _make_feed_stream(spark, tmp_path, *messages)
        await_queries(
            monitoring.track_flight_status(feed, output, RUN_ONCE),
            advice.track_alert_outcomes(
                feed, routes, build_logistic_model([9, 0, 0, 0]), output, RUN_ONCE
            ),
        )
        return set((tmp_path / "out").rglob("part-*.parquet"))

    next_day_messages = make_message(-1, 7, "wheelsoff", 25), make_message(
        -2, 7, "arrived", 49
    )
    existing_files = run_batch(
        *(make_message(i, i, "wheelsoff") for i in range(5000)), *next_day_messages
    )
    new_files = (
        run_batch(
            make_message(5000, 7, "arrived", 24),
            make_message(5001, 4321, "arrived", 24),
        )
        - existing_files
    )
    assert sum(pq.read_metadata(file).num_rows for file in new_files) <= 6
    outcomes = advice.outcome_table(spark, output).read().groupBy("outcome").count()
    assert_rows(outcomes, [("no_arrival", 4998), ("right", 3)])
    statuses = (
        monitoring.flight_status_table(spark, output).read().groupBy("status").count()
    )
    assert_rows(statuses, [("arrived", 2), ("wheelsoff", 4998)])


def test_job_keeps_polling_by_default(spark, tmp_path, output):
    query = delivery.publish_envelopes(
        _make_feed_stream(spark, tmp_path, {"message_id": 1}), output
    )
    try:
        query.processAllAvailable()
        _make_feed_stream(spark, tmp_path, {"message_id": 2})
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        delivery.read_envelopes(spark, output).select("message_id"), [(1,), (2,)]
    )


def test_query_failure_stops_other_queries(spark, tmp_path, output):
    feed = _make_feed_stream(spark, tmp_path, {"message_id": 1})
    healthy_query = delivery.publish_envelopes(feed, output)
    with pytest.raises(StreamingQueryException):
        await_queries(
            healthy_query,
            start_foreach_batch(feed, output, "failing", RUN_ONCE, lambda *_: 1 / 0),
        )
    assert not healthy_query.isActive
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_envelopes_match_kafka_sink_schema(spark):
    messages = [
        {"message_id": 7, "event_type": "arrived", "event_data": "é"},
        {"message_id": 8},
    ]
    envelopes = build_envelopes(
        make_table(spark, "event_feed", messages), clock=lit(NOON)
    )
    header = {"key": "EventTimeStamp", "value": b"2023-11-03T12:00:00.000000Z"}
    assert collect_records(delivery.to_kafka_records(envelopes)) == [
        {
            "topic": "arrived_topic",
            "key": "7",
            "value": "é".encode(),
            "headers": [header],
        }
    ]


@pytest.mark.usefixtures("many_partitions")
def test_match_arrivals_equals_brute_force_join(spark):
    rng = random.Random(11)

    def make_message(message_id):
        half_days = rng.randrange(-3, 4)
        jitter = rng.randrange(-1, 2)
        notify_time = NOON + timedelta(hours=12 * half_days, microseconds=jitter)
        values = rng.choice(
            [(True, None), (False, None), (None, float(rng.randrange(30)))]
        )
        flight_id = rng.choice([0, rng.randrange(150)])
        received_at = NOON + timedelta(seconds=rng.randrange(5))
        return (
            message_id,
            flight_id,
            None if message_id % 40 == 0 else notify_time,
            received_at,
            *values,
        )

    messages = [make_message(message_id) for message_id in range(1500)]
    expected = []
    for message_id, flight_id, alert_time, _, cancel_meeting, _ in (
        m for m in messages if m[4] is not None
    ):
        candidates = [
            (received_at, arrival_message_id, delay)
            for arrival_message_id, arrival_flight_id, arrival_time, received_at, _, delay in messages
            if delay is not None
            and arrival_flight_id == flight_id
            and alert_time
            and arrival_time
            if timedelta(0) <= arrival_time - alert_time <= timedelta(hours=24)
        ]
        delay = max(candidates)[2] if candidates else None
        outcome = (
            "no_arrival"
            if delay is None
            else "right" if cancel_meeting == (delay >= 15) else "wrong"
        )
        expected.append((message_id, flight_id, cancel_meeting, delay, outcome))
    schema = (
        "message_id bigint, flight_id bigint, notify_time timestamp, received_at timestamp,"
        " cancel_meeting boolean, arr_delay double"
    )
    assert_rows(
        match_arrivals(create_local_dataframe(spark, messages, schema)), expected
    )
