import gzip
import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from blocktime.domain import CLOCK_COLUMNS, EVENT_TYPES
from blocktime.jobs import events as jobs
from blocktime.operators import flight_times
from blocktime.operators.feed import decode_payloads
from blocktime.operators.frames import create_local_dataframe
from blocktime.operators.recent_delays import compute_recent_airport_delays
from blocktime.plans import events as plans
from blocktime.plans.events_sql import NUMBERED_EVENTS
from blocktime.sinks.events import filter_events_between, read_event_files
from blocktime.sources.airports import read_airports_with_timezones
from blocktime.sources.flight_lines import read_json_lines
from blocktime.sources.tables import stream_table
from blocktime.streaming.delivery import read_topics, route_events, stream_flight_events
from blocktime.streaming.runtime import StreamOptions, await_queries
from tests.builders import airport_line
from tests.support import (
    assert_matches_sql,
    assert_rows,
    recent_plans,
    collect_records,
    rows,
    make_table,
    utc,
)

OVERNIGHT_FLIGHT = {
    "fl_date": date(2023, 1, 15),
    "origin_airport_seq_id": "east",
    "dest_airport_seq_id": "east",
    **dict(zip(CLOCK_COLUMNS, ["2320", "2330", "2345", "0100", "0105", "0110"])),
    "dep_delay": 10.0,
    "taxi_out": 15.0,
    "taxi_in": 10.0,
    "arr_delay": 5.0,
    "distance": 300.0,
}
MISSING_DEST_TIMES = {"wheels_on": "", "crs_arr_time": None, "arr_time": ""}
DELAYED_PAST_MIDNIGHT = {
    "crs_dep_time": "2350",
    "dep_time": "0020",
    "wheels_off": "0035",
    "dep_delay": 30.0,
}


@pytest.fixture(scope="module")
def airports(spark):
    timezones = [
        ("east", "ok", "America/New_York"),
        ("guam", "ok", "Pacific/Guam"),
        ("hawaii", "ok", "Pacific/Honolulu"),
        ("sea", "none", None),
        ("lost", "invalid", None),
    ]
    return create_local_dataframe(
        spark, timezones, "airport_seq_id string, zone_status string, tz string"
    )


def _make_flights_df(spark, *overrides):
    records = (
        {**OVERNIGHT_FLIGHT, "flight_id": i, **override}
        for i, override in enumerate(overrides)
    )
    return make_table(spark, "flights", records)


def test_quarantines_invalid_flights_with_first_matching_reason(
    spark, airports, tmp_path
):
    cases = [
        ({}, None),
        ({"dest_airport_seq_id": None, "dep_time": "n/a"}, "unknown_airport"),
        ({"origin_airport_seq_id": "east "}, "unknown_airport"),
        ({"dest_airport_seq_id": "lost", "fl_date": None}, "invalid_zone"),
        ({"dest_airport_seq_id": "lost", **MISSING_DEST_TIMES}, None),
        ({"fl_date": None, "dep_time": "45"}, "bad_date"),
        ({"fl_date": None, **dict.fromkeys(CLOCK_COLUMNS, "")}, None),
        ({"wheels_on": "930.0", "dep_time": None}, "bad_clock"),
        ({"dest_airport_seq_id": "sea", "wheels_on": "930.0"}, None),
    ]
    flights = _make_flights_df(spark, *(override for override, _ in cases))
    valid_df, rejected_df = jobs.quarantine_invalid_flights(
        flights, airports, str(tmp_path)
    )
    expected_reasons = [(i, reason) for i, (_, reason) in enumerate(cases) if reason]
    assert_rows(rejected_df.select("flight_id", "reject_reason"), expected_reasons)
    assert_rows(valid_df.union(rejected_df.drop("reject_reason")), rows(flights))


def test_overnight_times_roll_over_and_missing_times_have_zero_offset(spark, airports):
    flights = _make_flights_df(
        spark, {}, MISSING_DEST_TIMES, {"dest_airport_seq_id": "sea"}, {"dep_time": ""}
    )
    normalized_df = flight_times.normalize_flight_times(flights, airports)
    dep_time = utc("2023-01-16 04:30")
    arr_time = utc("2023-01-16 06:10")
    assert_rows(
        normalized_df.select(
            "flight_id", "dep_time", "arr_time", "arr_airport_tzoffset"
        ),
        [
            (0, dep_time, arr_time, -18000.0),
            (1, dep_time, None, 0.0),
            (2, dep_time, None, 0.0),
            (3, None, utc("2023-01-15 06:10"), -18000.0),
        ],
    )


def test_audit_flags_departure_delayed_past_midnight(spark, airports):
    normalized_df = flight_times.normalize_flight_times(
        _make_flights_df(spark, {}, DELAYED_PAST_MIDNIGHT), airports
    )
    gaps_df = flight_times.audit_utc_times(normalized_df).select(
        "flight_id", "dep_gap", "arr_gap"
    )
    assert_rows(gaps_df, [(1, -1440.0, 0.0)])


def test_infer_utc_times_handles_midnight_date_line_and_dst(spark, airports):
    date_line_flight = {
        "origin_airport_seq_id": "guam",
        "dest_airport_seq_id": "hawaii",
        **dict(zip(CLOCK_COLUMNS, ["0700", "0710", "0725", "1755", "1800", "1805"])),
    }
    dst_overlap_flight = {
        "fl_date": date(2023, 11, 4),
        "crs_arr_time": "0050",
        "arr_delay": 80.0,
    }
    repaired_df = flight_times.infer_utc_times_from_delays(
        _make_flights_df(
            spark, DELAYED_PAST_MIDNIGHT, date_line_flight, dst_overlap_flight
        ),
        airports,
    )
    assert_rows(
        repaired_df.select("flight_id", "dep_time", "arr_time"),
        [
            (0, utc("2023-01-16 05:20"), utc("2023-01-16 06:10")),
            (1, utc("2023-01-14 21:10"), utc("2023-01-15 04:05")),
            (2, utc("2023-11-05 03:30"), utc("2023-11-05 06:10")),
        ],
    )


def test_infer_utc_times_handles_missing_schedule_or_origin_timezone(spark, airports):
    flights = _make_flights_df(
        spark,
        DELAYED_PAST_MIDNIGHT | {"crs_dep_time": ""},
        {"crs_arr_time": None},
        {"origin_airport_seq_id": "sea"},
        {"dep_delay": 1e300, "arr_delay": -1e300},
    )
    repaired_df = flight_times.infer_utc_times_from_delays(flights, airports)
    dep_time, crs_arr_time, arr_time = (
        utc(f"2023-01-16 {time}") for time in ("04:30", "06:05", "06:10")
    )
    assert_rows(
        repaired_df.select("flight_id", "dep_time", "crs_arr_time", "arr_time"),
        [
            (0, utc("2023-01-16 05:20"), crs_arr_time, arr_time),
            (1, dep_time, None, arr_time),
            (2, None, utc("2023-01-15 06:05"), utc("2023-01-15 06:10")),
            (3, dep_time, crs_arr_time, arr_time),
        ],
    )


def test_date_repair_adds_no_nulls_and_reduces_audit_failures(spark, sample_dir):
    repaired_df = plans.repair_flight_dates(spark, sample_dir)
    not_null_exprs = "flight_id", *(f"{name} IS NOT NULL" for name in CLOCK_COLUMNS)
    normalized_df = plans.normalize_flight_times(spark, sample_dir)
    assert rows(repaired_df.selectExpr(*not_null_exprs)) == rows(
        normalized_df.selectExpr(*not_null_exprs)
    )
    gaps_df = flight_times.audit_utc_times(repaired_df)
    assert gaps_df.filter("abs(dep_gap) > 720 OR abs(arr_gap) > 720").isEmpty()
    assert gaps_df.count() < plans.audit_utc_times(spark, sample_dir).count() / 5


@pytest.mark.usefixtures("many_partitions")
def test_event_table_is_sorted_by_time_and_supports_range_filters(
    spark, airports, tmp_path
):
    flights = _make_flights_df(
        spark, *({"fl_date": date(2023, 1, day)} for day in range(31, 0, -1))
    )
    for _ in range(2):
        events_df = jobs.backfill_events(
            flights, airports, str(tmp_path), {"arrived": ["dep_delay"]}
        )
    files = sorted((tmp_path / "event_table").glob("event_month=*/part-*"))
    event_numbers = [
        n for file in files for n in pq.ParquetFile(file).read()["event_no"].to_pylist()
    ]
    assert event_numbers == list(range(1, 94))
    filtered_df = filter_events_between(
        events_df, utc("2023-01-31 06:10"), utc("2023-02-01 04:45")
    )
    expected = [(90, "arrived", None, 300.0), (91, "departed", 10.0, 300.0)]
    assert_rows(
        filtered_df.select("event_no", "event_type", "dep_delay", "distance"), expected
    )
    with pytest.raises(ValueError, match="time zone"):
        filter_events_between(events_df, datetime(2023, 1, 1), datetime(2023, 1, 2))


def test_historical_event_range_can_be_replayed_as_stream(spark, airports, tmp_path):
    output_dir = str(tmp_path)
    events_df = jobs.backfill_events(_make_flights_df(spark, {}), airports, output_dir)
    jobs.export_feed(events_df, utc("2023-01-16 04:45"), utc("2023-01-17"), output_dir)
    feed_stream = stream_table(spark, output_dir, "event_feed")
    await_queries(
        route_events(feed_stream, output_dir, options=StreamOptions(interval=None))
    )
    delivered_df = decode_payloads(read_topics(spark, output_dir))
    assert_rows(
        delivered_df.select("topic", "flight_id", "event_time", "arr_delay"),
        [
            ("wheelsoff", 0, utc("2023-01-16 04:45"), None),
            ("arrived", 0, utc("2023-01-16 06:10"), 5.0),
        ],
    )


def test_range_delivery_is_idempotent_and_writes_report(spark, airports, tmp_path):
    events_df = jobs.backfill_events(
        _make_flights_df(spark, {}, {}), airports, str(tmp_path)
    )
    destinations = {"departed": "left", "arrived": "landed"}
    for _ in range(2):
        delivered_df = jobs.events_to_feed(
            events_df, utc("2023-01-16 04:45"), None, str(tmp_path), destinations
        )
    expected = [(3, "unrouted"), (4, "unrouted"), (5, "landed"), (6, "landed")]
    assert_rows(delivered_df.select("message_id", "topic"), expected)
    assert (tmp_path / "topics" / "topic=left").is_dir()
    report = json.loads((tmp_path / "delivered.json").read_text())
    assert report == {"departed": 0, "wheelsoff": 0, "arrived": 2}


def test_delivery_counts_messages_without_rescanning_output(spark, airports, tmp_path):
    events_df = jobs.backfill_events(
        _make_flights_df(spark, {}, {}), airports, str(tmp_path)
    )
    jobs.events_to_feed(events_df, None, None, str(tmp_path))
    (topics_plan,) = (
        plan for plan in recent_plans(spark) if f"{tmp_path}/topics" in plan
    )
    assert "WriteFiles" in topics_plan
    assert json.loads((tmp_path / "delivered.json").read_text()) == dict.fromkeys(
        EVENT_TYPES, 2
    )


def test_report_counts_duplicates_and_custom_types_but_excludes_unrouted(
    spark, airports, tmp_path
):
    flights = _make_flights_df(spark, {}, {"flight_id": 0}, {"flight_id": None})
    events_df = jobs.backfill_events(flights, airports, str(tmp_path))
    remapped_df = events_df.replace(
        {"departed": None, "wheelsoff": "gate.change"}, subset="event_type"
    )
    destinations = dict.fromkeys(
        ["departed", "arrived", "gate.change", "unused"], "all"
    )
    delivered_df = jobs.events_to_feed(
        remapped_df, None, None, str(tmp_path), destinations
    )
    assert_rows(delivered_df.groupBy("topic").count(), [("all", 6), ("unrouted", 3)])
    report = json.loads((tmp_path / "delivered.json").read_text())
    assert report == {"departed": 0, "wheelsoff": 0, "arrived": 3, "gate.change": 3}


@pytest.mark.parametrize("size", [0, 1])
def test_empty_table_or_range_reports_zero_messages(spark, airports, tmp_path, size):
    flights = _make_flights_df(spark, *[{}] * size).repartition(2)
    events_df = jobs.backfill_events(flights, airports, str(tmp_path))
    assert jobs.events_to_feed(
        events_df, utc("2024-01-01"), None, str(tmp_path)
    ).isEmpty()
    assert json.loads((tmp_path / "delivered.json").read_text()) == dict.fromkeys(
        EVENT_TYPES, 0
    )


def test_delivery_avoids_sort_and_uses_zstd_compression(spark, airports, tmp_path):
    events_df = jobs.backfill_events(
        _make_flights_df(spark, {}, {}), airports, str(tmp_path)
    )
    assert jobs.events_to_feed(events_df, None, None, str(tmp_path)).count() == 6
    write_plans = [plan for plan in recent_plans(spark) if "WriteFiles" in plan]
    (topics_plan,) = (plan for plan in write_plans if f"{tmp_path}/topics" in plan)
    assert "Sort" not in topics_plan
    for table_name in ("event_table", "topics"):
        files = (tmp_path / table_name).glob("*/part-*")
        columns = [pq.read_metadata(file).row_group(0).column(0) for file in files]
        assert {column.compression for column in columns} == {"ZSTD"}


def test_three_ranges_deliver_every_stored_event(spark, sample_dir):
    expected_sql = f"""
        SELECT event_no AS message_id,
            1 + (event_date >= '2023-05-01')::INT + (event_date >= '2023-05-03')::INT AS range_no,
            event_type AS topic, event_time AS notify_time,
            * EXCLUDE (event_no, event_type, event_time, event_date)
        FROM ({NUMBERED_EVENTS})
    """
    delivered_df = plans.events_to_feed(spark, sample_dir).drop("event_data")
    assert_matches_sql(delivered_df, expected_sql, sample_dir)


def test_recent_delays_aggregate_other_flights_in_hour_before_takeoff(spark):
    def make_flight(flight_id, origin, dep_time, wheels_off=None):
        times = [
            None if time is None else utc(f"2023-01-{time}")
            for time in (dep_time, wheels_off, dep_time)
        ]
        return (
            flight_id,
            origin,
            "B",
            float(flight_id),
            None if flight_id == 2 else 1.0,
            *times,
        )

    flights = [
        make_flight(1, "A", "15 23:29:59"),
        make_flight(2, "A", "15 23:30"),
        make_flight(4, "A", "16 00:29:59"),
        make_flight(5, "A", "16 00:30"),
        make_flight(6, "a", "16 00:10"),
        make_flight(7, "A", "16 00:10", wheels_off="16 00:30"),
        make_flight(8, "", "16 03:10"),
        make_flight(9, "", "16 03:20", wheels_off="16 03:30"),
    ]
    schema = (
        "flight_id long, origin string, dest string, dep_delay double, arr_delay double,"
        " dep_time timestamp, wheels_off timestamp, arr_time timestamp"
    )
    delays_df = compute_recent_airport_delays(
        create_local_dataframe(spark, flights, schema)
    ).drop("event_time")
    assert_rows(delays_df, [(7, 2, 3.0, 2, 1.0), (9, 0, None, 1, 1.0)])


@pytest.fixture
def raw_files(spark, tmp_path):
    """Create an empty flights directory, an airport CSV and a time zone lookup; return their paths."""
    (tmp_path / "flights").mkdir()
    airport_file = tmp_path / "airports.csv.gz"
    airport_file.write_bytes(
        gzip.compress(f"header\n{airport_line('east', '40', '-73')}".encode())
    )
    cell = {"lat_cell": 80, "lon_cell": -146, "tz": "America/New_York"}
    pq.write_table(
        make_table(spark, "zone_cells", [cell]).toArrow(), tmp_path / "zones.parquet"
    )
    return [
        str(tmp_path / name) for name in ("flights", "airports.csv.gz", "zones.parquet")
    ]


def _make_flight_line(**overrides):
    record = {**OVERNIGHT_FLIGHT, **overrides}
    return json.dumps(
        {name.upper(): value for name, value in record.items()}, default=str
    )


def _read_written_events(output_dir, destination):
    files = (output_dir / "events" / f"destination={destination}").glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_flights_to_events_writes_masked_json_and_is_idempotent(
    spark, raw_files, tmp_path
):
    # The third line is deliberately truncated.
    lines = [
        _make_flight_line(),
        _make_flight_line(dep_time="n/a"),
        _make_flight_line()[:40],
    ]
    (tmp_path / "flights" / "a.json").write_text("\n".join(lines))
    output_dir = tmp_path / "out"
    for _ in range(2):
        events_df = jobs.flights_to_events(spark, *raw_files, str(output_dir))

    assert events_df.count() == 3
    (departed,), (wheelsoff,), (arrived,) = (
        _read_written_events(output_dir, name)
        for name in ("departed", "wheelsoff", "arrived")
    )
    assert departed["EVENT_TIME"] == departed["DEP_TIME"] == "2023-01-16 04:30:00"
    assert departed["ARR_AIRPORT_TZOFFSET"] == -18000
    assert wheelsoff.keys() - departed.keys() == {"TAXI_OUT", "WHEELS_OFF"}
    arrival_only_fields = {"WHEELS_ON", "TAXI_IN", "ARR_TIME", "ARR_DELAY", "DISTANCE"}
    assert arrived.keys() - wheelsoff.keys() == arrival_only_fields

    quarantined = {
        record["REJECT_REASON"]: record
        for record in _read_written_events(output_dir, "quarantined")
    }
    line_ids = {record.pop("LINE_ID") for record in (departed, *quarantined.values())}
    assert len(line_ids) == 3 and arrived["LINE_ID"] in line_ids
    assert quarantined["bad_clock"] == {
        **json.loads(lines[1]),
        "REJECT_REASON": "bad_clock",
    }
    assert quarantined["unreadable_line"]["LINE_TEXT"] == lines[2]
    assert quarantined["unreadable_line"]["FILE_NAME"] == "a.json"


def test_streaming_output_matches_batch_across_restarts(spark, raw_files, tmp_path):
    flights_dir, *dimension_paths = raw_files
    airports = read_airports_with_timezones(spark, *dimension_paths)
    output_dir = tmp_path / "stream"
    for i, lines in enumerate(
        [
            [_make_flight_line(), "[]"],
            [_make_flight_line(), _make_flight_line(fl_date="2021-03-14")],
        ]
    ):
        (tmp_path / "flights" / f"{i}.json").write_text("\n".join(lines))
        lines_stream = read_json_lines(spark.readStream, flights_dir)
        options = StreamOptions(interval=None)
        await_queries(
            stream_flight_events(lines_stream, airports, str(output_dir), options)
        )

    batch_df = jobs.flights_to_events(spark, *raw_files, str(tmp_path / "batch"))
    assert len(collect_records(batch_df)) == 9
    assert len({event["line_id"] for event in collect_records(batch_df)} - {None}) == 3
    assert_rows(
        read_event_files(spark, str(output_dir / "events"), {"line_id": "bigint"}),
        rows(batch_df),
    )
    assert [
        record["LINE_TEXT"]
        for record in _read_written_events(output_dir, "quarantined")
    ] == ["[]"]
