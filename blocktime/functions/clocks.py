"""Conversions for local ``hhmm`` times and UTC timestamps, independent of the session time zone."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    from_utc_timestamp,
    lit,
    lpad,
    octet_length,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

# Spark resolves a literal time zone once but a time zone column once per row, which dominates the
# cost of a conversion. The zones that cover most flights therefore get a fast path as literals.
_COMMON_TIME_ZONES = (
    "America/New_York",
    "America/Chicago",
    "America/Los_Angeles",
    "America/Denver",
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_UTC_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}( {_TIME_PATTERN}|T{_TIME_PATTERN}\.\d{{6}}Z)\z"
)


def is_malformed_hhmm(hhmm: Column) -> Column:
    """Return whether the value is non-empty and is not three or four ASCII digits."""
    return ~hhmm.rlike(r"\A(?:[0-9]{3,4}+)?+\z")


def hhmm_to_minutes(hhmm: Column) -> Column:
    """Convert ``hhmm`` to minutes after midnight, reading the first two digits as hours.

    There is no range check and no padding, so ``2400`` is the next midnight and ``930`` is 93
    hours. Empty input returns null. Malformed input never raises, but the result is undefined.
    """
    hhmm_int = when(hhmm != "", hhmm.try_cast("smallint"))
    divisor = when(octet_length(hhmm) == 3, 10).otherwise(100)
    return call_function("div", hhmm_int, divisor) * 60 + hhmm_int % divisor


def _epoch_seconds(date: Column) -> Column:
    return unix_date(date).cast("bigint") * SECONDS_PER_DAY


def _convert_time_zone(convert_fn: Callable, timestamp: Column, zone: Column) -> Column:
    fast_paths = [
        when(zone == name, convert_fn(timestamp, name)) for name in _COMMON_TIME_ZONES
    ]
    return coalesce(*fast_paths, convert_fn(timestamp, zone))


def _local_seconds_to_utc(local_seconds: Column, zone: Column) -> Column:
    return _convert_time_zone(to_utc_timestamp, timestamp_seconds(local_seconds), zone)


def local_midnight(date: Column, zone: Column) -> Column:
    """Return the UTC timestamp of the start of ``date`` in the given time zone."""
    return _local_seconds_to_utc(_epoch_seconds(date), zone)


def local_to_utc(
    date: Column, hhmm: Column, zone: Column, dst: str = "midnight"
) -> Column:
    """Convert a local time to a UTC timestamp, or null if the date, time or zone is missing.

    The ``midnight`` rule applies the UTC offset at local midnight to the whole day, so it is an
    hour off after a DST transition. The ``wall_clock`` rule uses the offset in effect at the local
    time; a nonexistent or ambiguous local time uses the offset before the transition.
    """
    return local_times_to_utc(date, [hhmm], zone, dst)[0]


def local_times_to_utc(
    date: Column, local_times: Sequence[Column], zone: Column, dst: str
) -> list[Column]:
    """Apply :func:`local_to_utc` to several ``hhmm`` columns that share a date and time zone."""
    elapsed_seconds = [hhmm_to_minutes(hhmm) * 60 for hhmm in local_times]
    if dst == "midnight":
        day_start = unix_seconds(local_midnight(date, zone))
        return [timestamp_seconds(day_start + seconds) for seconds in elapsed_seconds]
    if dst == "wall_clock":
        day_start = _epoch_seconds(date)
        return [
            _local_seconds_to_utc(day_start + seconds, zone)
            for seconds in elapsed_seconds
        ]
    raise ValueError(f"dst must be 'midnight' or 'wall_clock', not {dst!r}")


def resolve_nearest_timestamp(hhmm: Column, zone: Column, expected: Column) -> Column:
    """Return the timestamp within twelve hours of ``expected`` whose local time is ``hhmm``."""
    local_seconds = unix_seconds(_convert_time_zone(from_utc_timestamp, expected, zone))
    half_day = SECONDS_PER_DAY // 2
    delta = (
        pmod(
            hhmm_to_minutes(hhmm) * 60 - local_seconds + half_day, lit(SECONDS_PER_DAY)
        )
        - half_day
    )
    return timestamp_seconds(unix_seconds(expected) + delta)


def resolve_next_timestamp(hhmm: Column, zone: Column, start: Column) -> Column:
    """Return the first timestamp at or after ``start`` whose local time is ``hhmm``."""
    local_seconds = unix_seconds(from_utc_timestamp(start, zone))
    delta = pmod(hhmm_to_minutes(hhmm) * 60 - local_seconds, lit(SECONDS_PER_DAY))
    return to_utc_timestamp(timestamp_seconds(local_seconds + delta), zone)


def utc_offset_seconds(date: Column, zone: Column) -> Column:
    """Return the zone's UTC offset at the start of the day, negative west of Greenwich."""
    return (_epoch_seconds(date) - unix_seconds(local_midnight(date, zone))).cast("int")


def adjust_for_overnight(timestamp: Column, anchor: Column) -> Column:
    """Add 24 hours to the timestamp, at most once, if it is strictly before ``anchor``."""
    next_day = timestamp_micros(unix_micros(timestamp) + SECONDS_PER_DAY * 1_000_000)
    return when(timestamp < anchor, next_day).otherwise(timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional number of seconds from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return _to_utc_wall_time(timestamp).cast("date")


def _to_utc_wall_time(timestamp: Column) -> Column:
    """Return the UTC wall-clock time as a ``TIMESTAMP_NTZ``, truncated to seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + expr("INTERVAL 1 SECOND") * unix_seconds(timestamp)


def format_timestamp(timestamp: Column, style: str = "plain") -> Column:
    """Format in UTC: ``plain`` is ``2023-11-03 04:58:00``, ``iso`` ``2023-11-03T04:58:00.000000Z``."""
    plain = _to_utc_wall_time(timestamp).cast("string")
    if style == "plain":
        return plain
    if style != "iso":
        raise ValueError(f"style must be 'plain' or 'iso', not {style!r}")
    fraction = lpad(pmod(unix_micros(timestamp), lit(1_000_000)).cast("string"), 6, "0")
    return concat(replace(plain, lit(" "), lit("T")), lit("."), fraction, lit("Z"))


def parse_timestamp(text: Column) -> Column:
    """Parse either style produced by :func:`format_timestamp`. Any other input returns null."""
    utc_text = when(text.endswith("Z"), text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp"))
