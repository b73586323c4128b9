"""Point-in-time delay features for a flight's origin and destination airports, as of take-off.

To avoid a self-join, take-offs are unioned with each airport's events and aggregated over a
trailing window, which costs one shuffle each for origin and destination. Time is bucketed into
periods and skewed periods are salted, so window partitions stay bounded even at busy airports.
"""

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from blocktime.operators.frames import broadcast_if_small
from blocktime.operators.sampling import keyed_shard
from blocktime.session import checkpoint

# A (period, airport) key is skewed, and gets salted, if it has more events and take-offs than this.
ROWS_PER_SALT_BUCKET = 50_000

# Each task sorts the take-offs and events of about this many flights, regardless of input size.
_FLIGHTS_PER_TASK = 125_000

# Events in a period's last window are replicated to the next, so longer periods replicate fewer.
_WINDOWS_PER_PERIOD = 24

_PERIOD_AIRPORT_KEYS = ["period", "airport"]


def compute_recent_airport_delays(
    flights: DataFrame, window_minutes: int = 60, part_rows: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Aggregate other flights' delays over the ``window_minutes`` before each flight's take-off.

    Expects UTC times and omits flights without a take-off. Returns the count and mean delay of
    departures at the origin and of arrivals at the destination. The window includes its start and
    excludes the take-off time. Null or empty airport codes never match.
    """
    window_seconds = 60 * window_minutes
    observation = Observation()
    epoch_times = {
        name: unix_seconds(name) for name in ("dep_time", "wheels_off", "arr_time")
    }
    projected_df = flights.select(
        "flight_id", "origin", "dest", "dep_delay", "arr_delay", *epoch_times
    )
    projected_df = projected_df.withColumns(epoch_times).fillna("", ["origin", "dest"])
    projected_df = checkpoint(
        projected_df.observe(observation, F.count("*").alias("n"))
    )
    parallelism = flights.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(observation.get["n"] / _FLIGHTS_PER_TASK)
    )
    skewed_periods = broadcast_if_small(
        _find_skewed_periods(projected_df, window_seconds, part_rows)
    )

    take_offs = projected_df.filter("wheels_off IS NOT NULL").select(
        *("flight_id", "origin", "dest", col("wheels_off").alias("second")),
        *(
            _own_delay_in_window(prefix, window_seconds).alias(f"own_{prefix}")
            for prefix in ("dep", "arr")
        ),
    )
    feature_cols = []
    for airport_col, event_type, prefix in (
        ("origin", "departures", "dep"),
        ("dest", "arrivals", "arr"),
    ):
        events = projected_df.select(airport_col, f"{prefix}_time", f"{prefix}_delay")
        events = events.toDF("airport", "second", "delay")
        take_offs = take_offs.withColumnRenamed(airport_col, "airport")
        totals_df = _add_window_totals(
            take_offs, events, skewed_periods, window_seconds, num_partitions
        )
        own_delay = col(f"own_{prefix}")
        count = col("count") - own_delay.isNotNull().cast("int")
        total = col("total") - coalesce(own_delay, lit(0))
        features = {
            f"{airport_col}_{event_type}": coalesce(count, lit(0)),
            f"{airport_col}_{prefix}_delay": try_divide(total, count),
        }
        take_offs = totals_df.withColumns(features).drop("airport", "count", "total")
        feature_cols.extend(features)
    event_time = timestamp_seconds("second").alias("event_time")
    return take_offs.select("flight_id", event_time, *feature_cols)


def _own_delay_in_window(prefix: str, window_seconds: int) -> Column:
    """Return a flight's ``dep`` or ``arr`` delay if that event is in its own pre-take-off window."""
    is_in_window = (col("wheels_off") - col(f"{prefix}_time")).between(
        1, window_seconds
    )
    return when(is_in_window, col(f"{prefix}_delay"))


def _period_index(epoch_seconds: Column, window_seconds: int) -> Column:
    return floor(epoch_seconds / (_WINDOWS_PER_PERIOD * window_seconds))


def _explode_to_periods(events: DataFrame, window_seconds: int) -> DataFrame:
    """Replicate each event to every ``period`` in which a take-off's window could include it."""
    first_period, last_period = (
        _period_index(col("second") + lag, window_seconds)
        for lag in (0, window_seconds)
    )
    return events.withColumn("period", explode(sequence(first_period, last_period)))


def _find_skewed_periods(
    flights: DataFrame, window_seconds: int, part_rows: int
) -> DataFrame:
    """Return skewed (period, airport) keys with the number of salt buckets (``parts``) each needs."""
    stack_args = (
        "origin, dep_time, origin, wheels_off, dest, wheels_off, dest, arr_time"
    )
    events = flights.selectExpr(f"stack(4, {stack_args}) AS (airport, second)")
    num_buckets = ceil(F.count("*") / part_rows).alias("parts")
    return (
        _explode_to_periods(events, window_seconds)
        .groupBy(*_PERIOD_AIRPORT_KEYS)
        .agg(num_buckets)
        .filter("parts > 1")
    )


def _add_window_totals(
    take_offs: DataFrame,
    events: DataFrame,
    skewed_periods: DataFrame,
    window_seconds: int,
    num_partitions: int,
) -> DataFrame:
    """Add the ``count`` and ``total`` of the airport's delays in the window before each take-off.

    In skewed periods, take-offs are distributed across salt buckets, and events are pre-aggregated
    to one row per second and replicated to every bucket.
    """
    events = _explode_to_periods(
        events.filter("airport != '' AND delay IS NOT NULL"), window_seconds
    )
    unskewed_events = events.join(
        skewed_periods, _PERIOD_AIRPORT_KEYS, "anti"
    ).withColumns({"n": lit(1), "part": lit(0)})
    replicated_events = (
        events.join(skewed_periods, _PERIOD_AIRPORT_KEYS)
        .groupBy(*_PERIOD_AIRPORT_KEYS, "parts", "second")
        .agg(F.count("*").alias("n"), F.sum("delay").alias("delay"))
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .drop("parts")
    )
    salted_take_offs = (
        take_offs.withColumn("period", _period_index(col("second"), window_seconds))
        .join(skewed_periods, _PERIOD_AIRPORT_KEYS, "left")
        .withColumn("part", keyed_shard(0, coalesce("parts", lit(1)), "flight_id"))
    )
    trailing_window = (
        Window.partitionBy(*_PERIOD_AIRPORT_KEYS, "part")
        .orderBy("second")
        .rangeBetween(-window_seconds, -1)
    )
    is_take_off = col("n").isNull()
    return (
        salted_take_offs.unionByName(
            unskewed_events.unionByName(replicated_events), allowMissingColumns=True
        )
        .repartition(num_partitions, *_PERIOD_AIRPORT_KEYS, "part")
        .withColumns(
            {
                "count": F.sum("n").over(trailing_window),
                "total": F.sum("delay").over(trailing_window),
            }
        )
        .filter(is_take_off)
        .select(*take_offs.columns, "count", "total")
    )
