from datetime import date

import pytest
from pyspark.sql.functions import col

from blocktime.functions import clocks
from blocktime.operators.frames import create_local_dataframe
from tests.support import collect_records, utc

NEW_YORK = "America/New_York"

# (date, HHMM, time zone, UTC by midnight rule, UTC by wall-clock rule, UTC offset at midnight)
LOCAL_TIME_CASES = [
    ("2023-01-15", "0930", NEW_YORK, "2023-01-15 14:30", "2023-01-15 14:30", -18000),
    ("2023-01-15", "2400", NEW_YORK, "2023-01-16 05:00", "2023-01-16 05:00", -18000),
    ("2023-01-15", "930", NEW_YORK, "2023-01-19 02:00", "2023-01-19 02:00", -18000),
    ("2023-01-15", "2575", NEW_YORK, "2023-01-16 07:15", "2023-01-16 07:15", -18000),
    ("2023-03-12", "1200", NEW_YORK, "2023-03-12 17:00", "2023-03-12 16:00", -18000),
    ("2023-03-12", "0230", NEW_YORK, "2023-03-12 07:30", "2023-03-12 07:30", -18000),
    ("2023-11-05", "1200", NEW_YORK, "2023-11-05 16:00", "2023-11-05 17:00", -14400),
    ("2023-11-05", "0130", NEW_YORK, "2023-11-05 05:30", "2023-11-05 05:30", -14400),
    (
        "2023-11-05",
        "0030",
        "America/Havana",
        "2023-11-05 04:30",
        "2023-11-05 04:30",
        -14400,
    ),
    (
        "2023-07-01",
        "1200",
        "America/Phoenix",
        "2023-07-01 19:00",
        "2023-07-01 19:00",
        -25200,
    ),
    (
        "2023-01-15",
        "0700",
        "Pacific/Guam",
        "2023-01-14 21:00",
        "2023-01-14 21:00",
        36000,
    ),
    ("2023-01-15", "", NEW_YORK, None, None, -18000),
    ("2023-01-15", None, NEW_YORK, None, None, -18000),
    ("2023-01-15", "0930", None, None, None, None),
]


def test_converts_local_times_to_utc_under_both_dst_rules(spark):
    local_times = create_local_dataframe(
        spark,
        [
            (date.fromisoformat(day), hhmm, zone)
            for day, hhmm, zone, *_ in LOCAL_TIME_CASES
        ],
        "day date, clock string, zone string",
    )
    day, hhmm, zone = map(col, local_times.columns)
    converted_df = local_times.select(
        clocks.local_to_utc(day, hhmm, zone).alias("midnight"),
        clocks.local_to_utc(day, hhmm, zone, "wall_clock").alias("wall_clock"),
        clocks.utc_offset_seconds(day, zone).alias("offset"),
    )
    assert [tuple(row.values()) for row in collect_records(converted_df)] == [
        (midnight and utc(midnight), wall_clock and utc(wall_clock), offset)
        for *_, midnight, wall_clock, offset in LOCAL_TIME_CASES
    ]


def test_rejects_unknown_dst_rule(spark):
    with pytest.raises(ValueError, match="dst must be"):
        clocks.local_to_utc(col("day"), col("clock"), col("zone"), "noon")


def test_nonempty_hhmm_requires_three_or_four_ascii_digits(spark):
    valid = ["930", "2575", "0000", ""]
    malformed = [
        "45",
        "930.0",
        "09:30",
        "n/a",
        " 930",
        "0930\n",
        "-930",
        "12345",
        "٩٣٠",
    ]
    input_df = create_local_dataframe(
        spark, zip([*valid, None, *malformed]), "clock string"
    )
    malformed_df = input_df.filter(clocks.is_malformed_hhmm(col("clock")))
    minutes_df = malformed_df.withColumn(
        "minutes", clocks.hhmm_to_minutes(col("clock"))
    )
    assert [row["clock"] for row in collect_records(minutes_df)] == malformed


def test_overnight_adjustment_adds_one_day_only_to_times_before_anchor(spark):
    anchor = utc("2023-03-12 04:00")
    times = [utc("2023-03-12 03:59"), anchor, utc("2023-03-09 04:00"), None]
    pairs = [*((time, anchor) for time in times), (anchor, None)]
    adjusted_df = create_local_dataframe(
        spark, pairs, "time timestamp, anchor timestamp"
    ).select(clocks.adjust_for_overnight(col("time"), col("anchor")).alias("time"))
    expected = [utc("2023-03-13 03:59"), anchor, utc("2023-03-10 04:00"), None, anchor]
    assert [row["time"] for row in collect_records(adjusted_df)] == expected


def test_timestamp_strings_round_trip_even_in_session_timezone_dst_gap(spark):
    timestamps = [
        utc("2023-03-12 02:30:00.000120"),
        utc("1969-12-31 23:59:59.5"),
        utc("2024-02-29"),
    ]
    time = col("time")
    formatted_df = create_local_dataframe(
        spark, zip(timestamps), "time timestamp"
    ).select(
        clocks.format_timestamp(time).alias("plain"),
        clocks.format_timestamp(time, "iso").alias("iso"),
        clocks.parse_timestamp(clocks.format_timestamp(time)).alias("from_plain"),
        clocks.parse_timestamp(clocks.format_timestamp(time, "iso")).alias("from_iso"),
        clocks.utc_date(time).alias("day"),
    )
    assert [tuple(row.values()) for row in collect_records(formatted_df)] == [
        (f"{t:%F %T}", f"{t:%FT%T.%fZ}", t.replace(microsecond=0), t, t.date())
        for t in timestamps
    ]


def test_invalid_timestamp_strings_parse_to_null(spark):
    invalid_timestamps = [
        "2023-02-30 10:00:00",
        "2023-02-03 24:00:00",
        "2023-02-03 10:00:60",
        "2023-02-03T10:00:00Z",
        "2023-02-03 10:00:00 ",
        "2023-2-3 10:00:00",
        "",
    ]
    input_df = create_local_dataframe(spark, zip(invalid_timestamps), "text string")
    assert input_df.filter(clocks.parse_timestamp(col("text")).isNotNull()).isEmpty()
