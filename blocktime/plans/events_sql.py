"""DuckDB reference SQL for the queries in :mod:`blocktime.plans.events`."""

from blocktime.plans.inputs_sql import (
    json_integer_sql,
    json_number_sql,
    json_object_sql,
    json_string_sql,
)

US_AIRPORTS = """
WITH records AS (
    SELECT line_no, [trim(field, '"')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM airport_lines
    WHERE line_no > (SELECT min(line_no) FROM airport_lines)
), airports AS (
    SELECT fields[1] AS airport_seq_id,
        try_cast(fields[22] AS DOUBLE) AS lat, try_cast(fields[27] AS DOUBLE) AS lon
    FROM records
    WHERE len(fields) >= 27 AND list_contains(fields, 'United States') AND fields[1] <> ''
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY line_no DESC) = 1
)
SELECT airport_seq_id,
    CASE WHEN isfinite(lat) THEN lat END AS latitude,
    CASE WHEN isfinite(lon) THEN lon END AS longitude
FROM airports
"""

AIRPORT_ZONES = f"""
SELECT airport_seq_id, latitude, longitude,
    CASE WHEN NOT on_earth THEN 'invalid' WHEN tz IS NULL THEN 'none' ELSE 'ok' END AS zone_status,
    CASE WHEN on_earth THEN tz END AS tz
FROM (
    SELECT *, coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS on_earth
    FROM ({US_AIRPORTS})
) LEFT JOIN zone_cells ON lat_cell = floor(2 * latitude) AND lon_cell = floor(2 * longitude)
"""

_ORIGIN_TIME_COLUMNS = ("crs_dep_time", "dep_time", "wheels_off")
_DEST_TIME_COLUMNS = ("wheels_on", "crs_arr_time", "arr_time")


def validated_flights_sql(relation: str) -> str:
    """Build SQL that adds origin and destination time zones and a reject reason to flights."""
    return f"""
    WITH zones AS MATERIALIZED ({AIRPORT_ZONES}), zoned AS (
        SELECT f.*,
            coalesce(o.zone_status, 'unknown') AS origin_status, o.tz AS origin_tz,
            coalesce(d.zone_status, 'unknown') AS dest_status, d.tz AS dest_tz,
            [c FOR c IN [{", ".join(_ORIGIN_TIME_COLUMNS)}] IF c <> ''] AS at_origin,
            [c FOR c IN [{", ".join(_DEST_TIME_COLUMNS)}] IF c <> ''] AS at_dest
        FROM {relation} f
        LEFT JOIN zones o ON o.airport_seq_id = origin_airport_seq_id
        LEFT JOIN zones d ON d.airport_seq_id = dest_airport_seq_id
    ), examined AS (
        SELECT *, if(origin_status = 'ok', at_origin, []) || if(dest_status = 'ok', at_dest, [])
            AS clocks
        FROM zoned
    )
    SELECT * EXCLUDE (at_origin, at_dest, clocks), CASE
        WHEN 'unknown' IN (origin_status, dest_status) THEN 'unknown_airport'
        WHEN origin_status = 'invalid' AND len(at_origin) > 0 THEN 'invalid_zone'
        WHEN dest_status = 'invalid' AND len(at_dest) > 0 THEN 'invalid_zone'
        WHEN fl_date IS NULL AND len(clocks) > 0 THEN 'bad_date'
        WHEN len([c FOR c IN clocks IF NOT regexp_full_match(c, '[0-9]{{3,4}}')]) > 0
            THEN 'bad_clock'
    END AS reject_reason
    FROM examined
    """


def utc_flights_sql(relation: str, wall_clock: bool = False) -> str:
    """Build SQL that converts the times of valid flights to UTC and adds both airports' offsets."""

    def epoch_seconds_sql(time_col: str, tz_col: str) -> str:
        minutes = (
            f"(try_cast({time_col}[1:2] AS INT) * 60 + try_cast({time_col}[3:] AS INT))"
        )
        if wall_clock:
            local_ts = f"fl_date::TIMESTAMP + to_minutes({minutes})"
            # DuckDB resolves a DST overlap to the second occurrence, and a DST gap with the earlier
            # offset. Converting the time one hour earlier and adding 3600s gives the first occurrence.
            first_occurrence = (
                f"epoch(timezone({tz_col}, {local_ts} - INTERVAL 1 HOUR)) + 3600"
            )
            return f"least(epoch(timezone({tz_col}, {local_ts})), {first_occurrence}) AS {time_col}"
        return f"epoch(timezone({tz_col}, fl_date::TIMESTAMP)) + 60 * {minutes} AS {time_col}"

    def utc_offset_sql(required_col: str, tz_col: str) -> str:
        midnight_epoch = f"epoch(timezone({tz_col}, fl_date::TIMESTAMP))"
        return f"CASE WHEN {required_col} IS NULL THEN 0 ELSE epoch(fl_date) - {midnight_epoch} END"

    epoch_exprs = [
        epoch_seconds_sql(time_col, "origin_tz") for time_col in _ORIGIN_TIME_COLUMNS
    ]
    epoch_exprs += [
        epoch_seconds_sql(time_col, "dest_tz") for time_col in _DEST_TIME_COLUMNS
    ]
    timestamp_exprs = [
        f"to_timestamp({time_col}) AS {time_col}"
        for time_col in _ORIGIN_TIME_COLUMNS[:2]
    ]
    timestamp_exprs += [
        f"to_timestamp({time_col} + if({time_col} < dep_time, 86400, 0)) AS {time_col}"
        for time_col in ("wheels_off", *_DEST_TIME_COLUMNS)
    ]
    return f"""
    SELECT * EXCLUDE (origin_status, origin_tz, dest_status, dest_tz, reject_reason)
        REPLACE ({", ".join(timestamp_exprs)}),
        {utc_offset_sql("wheels_off", "origin_tz")} AS dep_airport_tzoffset,
        {utc_offset_sql("arr_time", "dest_tz")} AS arr_airport_tzoffset
    FROM (
        SELECT * REPLACE ({", ".join(epoch_exprs)})
        FROM ({validated_flights_sql(relation)}) WHERE reject_reason IS NULL
    )
    """


def masked_events_sql(relation: str) -> str:
    """Build SQL for the events of valid flights, nulling fields not yet known at event time."""
    arrival_cols = "wheels_on, taxi_in, arr_time, arr_delay, distance"
    return f"""
    WITH converted AS MATERIALIZED ({utc_flights_sql(relation)})
    SELECT * FROM (
        SELECT 'arrived' AS event_type, arr_time AS event_time, * FROM converted
        UNION ALL BY NAME
        SELECT 'wheelsoff' AS event_type, wheels_off AS event_time, * EXCLUDE ({arrival_cols})
        FROM converted
        UNION ALL BY NAME
        SELECT 'departed' AS event_type, dep_time AS event_time,
            * EXCLUDE (taxi_out, wheels_off, {arrival_cols})
        FROM converted
    ) WHERE event_time IS NOT NULL
    """


_FLIGHT_REPORTS = "(SELECT * EXCLUDE (loaded_at) FROM flights)"

FLIGHT_ZONES = f"""
SELECT flight_id, origin_status, origin_tz, dest_status, dest_tz FROM ({validated_flights_sql(_FLIGHT_REPORTS)})
"""

REJECTED_FLIGHTS = f"""
SELECT flight_id, reject_reason FROM ({validated_flights_sql(_FLIGHT_REPORTS)}) WHERE reject_reason IS NOT NULL
"""

UTC_FLIGHTS = utc_flights_sql(_FLIGHT_REPORTS)

_TIME_COLUMNS_SQL = ", ".join(_ORIGIN_TIME_COLUMNS + _DEST_TIME_COLUMNS)

WALL_CLOCK_TIMES = f"""
SELECT flight_id, {_TIME_COLUMNS_SQL}, [{_TIME_COLUMNS_SQL}] IS DISTINCT FROM by_midnight AS differs
FROM ({utc_flights_sql(_FLIGHT_REPORTS, wall_clock=True)})
JOIN (SELECT flight_id, [{_TIME_COLUMNS_SQL}] AS by_midnight FROM ({UTC_FLIGHTS})) USING (flight_id)
"""

AIRPORT_DAY_OFFSETS = f"""
SELECT origin_airport_seq_id, fl_date, tz,
    (epoch(fl_date) - epoch(timezone(tz, fl_date::TIMESTAMP)))::INT AS offset_seconds,
    ((epoch(timezone(tz, (fl_date + 1)::TIMESTAMP)) - epoch(timezone(tz, fl_date::TIMESTAMP)))
        / 60)::INT AS day_minutes,
    count(*) AS flights
FROM flights JOIN ({AIRPORT_ZONES}) ON airport_seq_id = origin_airport_seq_id
WHERE zone_status = 'ok' AND fl_date IS NOT NULL
GROUP BY ALL
"""

INCONSISTENT_TIMES = f"""
SELECT flight_id,
    (epoch(dep_time) - epoch(crs_dep_time)) / 60 - dep_delay AS dep_gap,
    (epoch(arr_time) - epoch(crs_arr_time)) / 60 - arr_delay AS arr_gap
FROM ({UTC_FLIGHTS})
WHERE abs(dep_gap) >= 1 OR abs(arr_gap) >= 1
"""

NUMBERED_EVENTS = f"""
SELECT flight_id, event_type, event_time, timezone('UTC', event_time)::DATE AS event_date,
    row_number() OVER (ORDER BY event_time, flight_id,
        list_position(['departed', 'wheelsoff', 'arrived'], event_type)) AS event_no,
    origin, dest, wheels_off, wheels_on, arr_time, dep_delay, taxi_out, taxi_in, arr_delay, distance
FROM ({masked_events_sql(_FLIGHT_REPORTS)})
"""


def _recent_delays_sql(event_type: str, airport_col: str, delay_col: str) -> str:
    return f"""
    SELECT own.flight_id, count(other.{delay_col}) AS events, avg(other.{delay_col}) AS delay
    FROM events own JOIN events other
      ON other.{airport_col} = own.{airport_col} AND other.flight_id <> own.flight_id
     AND other.second >= own.second - 3600 AND other.second < own.second
    WHERE own.event_type = 'wheelsoff' AND other.event_type = '{event_type}' AND own.{airport_col} <> ''
    GROUP BY ALL
    """


RECENT_AIRPORT_DELAYS = f"""
WITH events AS MATERIALIZED (SELECT *, epoch(event_time) AS second FROM ({NUMBERED_EVENTS}))
SELECT flight_id, event_time,
    coalesce(o.events, 0) AS origin_departures, o.delay AS origin_dep_delay,
    coalesce(d.events, 0) AS dest_arrivals, d.delay AS dest_arr_delay
FROM events
LEFT JOIN ({_recent_delays_sql("departed", "origin", "dep_delay")}) o USING (flight_id)
LEFT JOIN ({_recent_delays_sql("arrived", "dest", "arr_delay")}) d USING (flight_id)
WHERE event_type = 'wheelsoff'
"""

DECODED_MESSAGES = f"""
SELECT message_id, event_type, notify_time, received_at, doc IS NOT NULL AS readable,
    {json_integer_sql("FLIGHT_ID")} AS flight_id,
    {json_string_sql("CARRIER")} AS carrier,
    {json_string_sql("ORIGIN")} AS origin,
    {json_string_sql("DEST")} AS dest,
    {json_number_sql("DEP_DELAY")} AS dep_delay,
    {json_number_sql("TAXI_OUT")} AS taxi_out,
    {json_number_sql("ARR_DELAY")} AS arr_delay,
    {json_number_sql("DISTANCE")} AS distance,
    try_strptime({json_string_sql("EVENT_TIME")}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%fZ']) AS utc
FROM (SELECT *, {json_object_sql("event_data")} AS doc FROM (SELECT DISTINCT * FROM event_feed))
"""

DECODED_PAYLOADS = f"""
SELECT * EXCLUDE (event_type, notify_time, received_at, utc), timezone('UTC', utc) AS event_time,
    strftime(utc, '%Y-%m-%d %H:%M:%S') AS time_plain,
    strftime(utc, '%Y-%m-%dT%H:%M:%S.%fZ') AS time_iso
FROM ({DECODED_MESSAGES})
"""

MISSING_EVENTS = f"""
WITH stages(stage, name) AS (VALUES (1, 'departed'), (2, 'wheelsoff'), (3, 'arrived')), sent AS (
    SELECT flight_id, stage, name, min(received_at) AS received_at
    FROM ({DECODED_MESSAGES}) JOIN stages ON name = event_type
    WHERE flight_id IS NOT NULL GROUP BY ALL
), furthest AS (
    SELECT * FROM sent QUALIFY stage = max(stage) OVER (PARTITION BY flight_id)
)
SELECT flight_id, due.name AS missing_type, furthest.name AS seen_type, received_at AS noticed_at
FROM furthest JOIN stages due ON due.stage < furthest.stage
WHERE NOT EXISTS (FROM sent WHERE flight_id = furthest.flight_id AND stage = due.stage)
"""
