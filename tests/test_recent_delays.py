import random
from collections import Counter
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from blocktime.operators.frames import create_local_dataframe
from blocktime.operators.recent_delays import compute_recent_airport_delays
from blocktime.session import session_settings
from tests.support import assert_rows, physical_plan, rows, utc

SCHEMA = (
    "flight_id long, origin string, dest string, dep_delay double, arr_delay double,"
    " dep_time timestamp, wheels_off timestamp, arr_time timestamp"
)


@pytest.fixture(scope="module")
def odd_flights():
    """Synthetic flights around midnight, with nulls, unusual codes, tied times and duplicates."""
    rng = random.Random(1)
    midnight = utc("2023-01-16")
    offsets = [1800 * step + jitter for step in range(-4, 5) for jitter in (-1, 0, 1)]
    timestamps = [None, *(midnight + timedelta(seconds=offset) for offset in offsets)]
    choices = {
        "flight_id": [None, *range(100)],
        **dict.fromkeys(["origin", "dest"], ["A", "A", "A", "B", "a", "A ", "", None]),
        **dict.fromkeys(["dep_delay", "arr_delay"], [None, -7.0, 0.0, 2.5, 40.0]),
        **dict.fromkeys(["dep_time", "wheels_off", "arr_time"], timestamps),
    }
    flights = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(300)
    ]
    return flights + flights[:40]


def _brute_force_delays(flights, window_minutes):
    for current in (flight for flight in flights if flight["wheels_off"]):
        window_start, stats = (
            current["wheels_off"] - timedelta(minutes=window_minutes),
            [],
        )
        for airport_col, prefix in (("origin", "dep"), ("dest", "arr")):
            time_col, delay_col = f"{prefix}_time", f"{prefix}_delay"
            matches = [
                other
                for other in flights
                if current[airport_col]
                and other[airport_col] == current[airport_col]
                and other[delay_col] is not None
                if other[time_col]
                and window_start <= other[time_col] < current["wheels_off"]
            ]
            if current in matches:
                matches.remove(current)
            stats += [
                len(matches),
                fmean(other[delay_col] for other in matches) if matches else None,
            ]
        yield current["flight_id"], current["wheels_off"], *stats


def _make_single_airport_flights(spark, num_rows, seconds_expr):
    return spark.range(num_rows).selectExpr(
        *(
            "id AS flight_id",
            "'A' AS origin",
            "'A' AS dest",
            "1d AS dep_delay",
            "2d AS arr_delay",
        ),
        *(
            f"timestamp_seconds({seconds_expr}) AS {name}"
            for name in ("dep_time", "arr_time")
        ),
        f"timestamp_seconds({seconds_expr} + 60) AS wheels_off",
    )


@pytest.mark.parametrize(
    ("size", "minutes"), [(0, 60), (None, 60), (None, 1), (None, 2000)]
)
def test_recent_delays_match_brute_force_on_edge_cases(
    spark, odd_flights, size, minutes
):
    flights = odd_flights[:size]
    df = create_local_dataframe(spark, (flight.values() for flight in flights), SCHEMA)
    assert_rows(
        compute_recent_airport_delays(df, minutes),
        _brute_force_delays(flights, minutes),
    )


@pytest.mark.parametrize("part_rows", [10, 200])
def test_splitting_all_or_some_time_buckets_preserves_results(
    spark, odd_flights, part_rows
):
    df = create_local_dataframe(
        spark, (flight.values() for flight in odd_flights), SCHEMA
    )
    assert_rows(
        compute_recent_airport_delays(df, part_rows=part_rows),
        _brute_force_delays(odd_flights, 60),
    )


def test_origin_and_destination_each_require_one_shuffle(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        delays = compute_recent_airport_delays(
            _make_single_airport_flights(spark, 100, "600 * id")
        )
        assert len(delays.collect()) == 100
    final_plan, *_ = physical_plan(delays).partition("Initial Plan")
    assert final_plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" not in final_plan


@pytest.mark.parametrize(("code", "others"), [("A", 3999), (None, 0)])
def test_flights_with_same_airport_and_timestamp_are_split_across_partitions(
    spark, code, others
):
    flights = _make_single_airport_flights(spark, 4000, "0").withColumn(
        "dest", lit(code).cast("string")
    )
    delays = compute_recent_airport_delays(flights, part_rows=100)
    partition_ids, counts = zip(
        *rows(delays.select(spark_partition_id(), "dest_arrivals"))
    )
    assert counts == (others,) * 4000
    assert max(Counter(partition_ids).values()) < 3 * 4000 / min(
        8, spark.sparkContext.defaultParallelism
    )


def test_partition_size_is_bounded_with_few_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        delays = compute_recent_airport_delays(
            _make_single_airport_flights(spark, 1_500_000, "3000 * id")
        )
        sizes = rows(delays.groupBy(spark_partition_id()).agg(count("dest_arr_delay")))
    assert sum(size for _, size in sizes) == 1_500_000 - 1
    assert max(size for _, size in sizes) < 150_000
