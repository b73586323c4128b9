"""Validation of local flight times and their conversion to UTC.

Only lookups and projections are used, so both batch and streaming inputs run without a shuffle.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from blocktime.domain import CLOCK_COLUMNS, CLOCK_COLUMNS_BY_SIDE, REJECT_REASON
from blocktime.functions.clocks import (
    local_times_to_utc,
    is_malformed_hhmm,
    local_to_utc,
    resolve_nearest_timestamp,
    resolve_next_timestamp,
    adjust_for_overnight,
    seconds_between,
    utc_offset_seconds,
)
from blocktime.operators.airports import ZONE_COLUMNS, attach_airport_zones
from blocktime.operators.frames import split_generated_code, with_column_evaluated_once

# Time columns that roll over to the next day when they are earlier than the departure time.
_POST_DEPARTURE_COLUMNS = ("wheels_off", "wheels_on", "crs_arr_time", "arr_time")

# Maps each offset column to its side and required time column. The offset is 0 if that is missing.
_TZ_OFFSET_SOURCES = {
    "dep_airport_tzoffset": ("origin", "wheels_off"),
    "arr_airport_tzoffset": ("dest", "arr_time"),
}

# SQL expressions for the expected offset of each actual time from its scheduled time, in minutes.
_DELAY_MINUTES_EXPRS = {
    "dep_time": "dep_delay",
    "wheels_off": "coalesce(dep_delay, 0) + coalesce(taxi_out, 0)",
    "wheels_on": "coalesce(arr_delay, dep_delay, 0) - coalesce(taxi_in, 0)",
    "arr_time": "coalesce(arr_delay, dep_delay)",
}


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _reject_reason() -> Column:
    unknown_airport = []
    invalid_zone = []
    convertible = []
    malformed = []
    for side, time_cols in CLOCK_COLUMNS_BY_SIDE.items():
        status = col(f"{side}_status")
        has_time = greatest(*time_cols) != ""
        has_zone = status == "ok"
        unknown_airport.append(status == "unknown")
        invalid_zone.append((status == "invalid") & has_time)
        convertible.append(has_zone & has_time)
        malformed.append(
            has_zone & _any_of(is_malformed_hhmm(col(name)) for name in time_cols)
        )
    return (
        when(_any_of(unknown_airport), "unknown_airport")
        .when(_any_of(invalid_zone), "invalid_zone")
        .when(col("fl_date").isNull() & _any_of(convertible), "bad_date")
        .when(_any_of(malformed), "bad_clock")
    )


def validate_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Attach time zones and set ``reject_reason`` on flights whose times cannot be converted.

    Reasons, in order of precedence: the row's existing reason; ``unknown_airport``;
    ``invalid_zone``, for a time at an airport with invalid coordinates; ``bad_date``;
    ``bad_clock``. Times at an airport outside every time zone are not validated.
    """
    reason = _reject_reason()
    if REJECT_REASON in flights.columns:
        reason = coalesce(REJECT_REASON, reason)
    return attach_airport_zones(flights, airports).withColumn(REJECT_REASON, reason)


def split_valid_and_rejected_flights(
    flights: DataFrame, airports: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return valid flights with their time zones, and rejected flights with their reason."""
    validated_df = validate_flights(flights, airports)
    is_valid = col(REJECT_REASON).isNull()
    return validated_df.filter(is_valid).drop(REJECT_REASON), validated_df.filter(
        ~is_valid
    ).drop(*ZONE_COLUMNS)


def _build_utc_columns(dst: str) -> dict[str, Column]:
    utc_times = {}
    for side, time_cols in CLOCK_COLUMNS_BY_SIDE.items():
        local_times = [col(name) for name in time_cols]
        utc_times.update(
            zip(
                time_cols,
                local_times_to_utc(col("fl_date"), local_times, col(f"{side}_tz"), dst),
            )
        )
    for name in _POST_DEPARTURE_COLUMNS:
        utc_times[name] = adjust_for_overnight(utc_times[name], utc_times["dep_time"])
    return utc_times


def convert_times_to_utc(
    flights_with_zones: DataFrame, dst: str = "midnight"
) -> DataFrame:
    """Convert the six local time columns to UTC and replace time zones with offsets in seconds.

    Times earlier than the actual departure roll over to the next day. The departure itself always
    stays on ``fl_date``; :func:`audit_utc_times` finds flights that get the wrong date as a result.
    """
    offsets = {}
    for name, (side, required_col) in _TZ_OFFSET_SOURCES.items():
        offset = utc_offset_seconds(col("fl_date"), col(f"{side}_tz"))
        offsets[name] = coalesce(when(col(required_col) != "", offset), lit(0.0))
    # Use a single projection so each side's times and offset share one local-midnight lookup.
    return flights_with_zones.withColumns(_build_utc_columns(dst) | offsets).drop(
        *ZONE_COLUMNS
    )


def normalize_flight_times(
    flights: DataFrame, airports: DataFrame, dst: str = "midnight"
) -> DataFrame:
    """Apply :func:`convert_times_to_utc` to the flights that pass :func:`validate_flights`."""
    valid_df, _ = split_valid_and_rejected_flights(flights, airports)
    return convert_times_to_utc(valid_df, dst)


def compare_dst_rules(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Convert valid flights to UTC by the wall-clock rule; flag if the midnight rule ``differs``."""
    valid_df, _ = split_valid_and_rejected_flights(flights, airports)
    wall_clock_times = _build_utc_columns("wall_clock")
    midnight_times = _build_utc_columns("midnight")
    differs = _any_of(
        ~wall_clock_times[name].eqNullSafe(midnight_times[name])
        for name in CLOCK_COLUMNS
    )
    return valid_df.withColumns({**wall_clock_times, "differs": differs}).drop(
        *ZONE_COLUMNS
    )


def audit_utc_times(normalized_df: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Return flights whose UTC times and reported delays differ by at least ``tolerance`` minutes.

    Adds ``dep_gap`` and ``arr_gap``: the delay implied by the timestamps minus the reported delay,
    in minutes. A departure delayed past midnight has a gap of -1440.
    """
    gaps = []
    for prefix in ("dep", "arr"):
        implied_delay = (
            seconds_between(col(f"crs_{prefix}_time"), col(f"{prefix}_time")) / 60
        )
        gaps.append((implied_delay - col(f"{prefix}_delay")).alias(f"{prefix}_gap"))
    return (
        with_column_evaluated_once(normalized_df, "_gaps", struct(*gaps))
        .select(*normalized_df.columns, "_gaps.*")
        .filter(greatest(F.abs("dep_gap"), F.abs("arr_gap")) >= tolerance)
    )


def infer_utc_times_from_delays(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Convert valid flights to UTC, inferring the date of each time from the reported delays.

    Only the scheduled departure is anchored to ``fl_date``. The scheduled arrival resolves to the
    next occurrence of its local time, and each actual time to the occurrence nearest its scheduled
    time adjusted for delay and taxi time. Unlike :func:`convert_times_to_utc`, this correctly
    handles departures delayed past midnight, date line crossings and DST transitions.

    Actual times are still resolved when the schedule is missing. A missing scheduled departure is
    assumed to fall on ``fl_date``, and an arrival without a schedule resolves to its next
    occurrence after the departure. With no departure information at all, the arrival is assumed
    to be scheduled on ``fl_date``.
    """
    valid_df, _ = split_valid_and_rejected_flights(flights, airports)
    flight_date = col("fl_date")
    origin_tz = col("origin_tz")
    dest_tz = col("dest_tz")

    def add_minutes(timestamp: Column | str, minutes_expr: str) -> Column:
        seconds = coalesce((expr(minutes_expr) * 60).try_cast("int"), lit(0))
        return timestamp_seconds(unix_seconds(timestamp) + seconds)

    def resolve_actual_times(
        df: DataFrame, time_cols: tuple[str, ...], zone: Column, scheduled_col: str
    ) -> DataFrame:
        for name in time_cols:
            expected_time = add_minutes(scheduled_col, _DELAY_MINUTES_EXPRS[name])
            df = split_generated_code(df.withColumn("due", expected_time))
            df = df.withColumn(
                name, resolve_nearest_timestamp(col(name), zone, col("due"))
            )
        return df.drop("due", scheduled_col)

    # Local times range from 0001 to 2400, so all of them are within twelve hours of 1201.
    midday = local_to_utc(flight_date, lit("1201"), origin_tz, "wall_clock")
    departure_anchor = coalesce(
        "crs_dep_time",
        *(
            add_minutes(name, f"-({_DELAY_MINUTES_EXPRS[name]})")
            for name in ("dep_time", "wheels_off")
        ),
        local_to_utc(flight_date, lit("0001"), dest_tz, "wall_clock"),
    )
    return (
        split_generated_code(valid_df)
        .withColumn(
            "crs_dep_time",
            local_to_utc(flight_date, col("crs_dep_time"), origin_tz, "wall_clock"),
        )
        .withColumn("leaves", coalesce("crs_dep_time", midday))
        .transform(
            resolve_actual_times, ("dep_time", "wheels_off"), origin_tz, "leaves"
        )
        .transform(split_generated_code)
        .withColumn("departs", departure_anchor)
        .withColumn(
            "crs_arr_time",
            resolve_next_timestamp(col("crs_arr_time"), dest_tz, col("departs")),
        )
        .withColumn(
            "arrives", coalesce("crs_arr_time", add_minutes("departs", "12 * 60"))
        )
        .drop("departs")
        .transform(resolve_actual_times, ("wheels_on", "arr_time"), dest_tz, "arrives")
        .drop(*ZONE_COLUMNS)
    )
