"""DuckDB SQL that reproduces the final results of :mod:`blocktime.plans.streams`."""

from blocktime.plans.events_sql import DECODED_MESSAGES
from blocktime.plans.scoring_sql import REQUEST_PREDICTIONS, logistic_scores_sql

_KNOWN_TYPE = "event_type IN ('departed', 'wheelsoff', 'arrived')"
_LAG_SECONDS = "(epoch_us(received_at) - epoch_us(notify_time)) / 1e6"

ROUTED_MESSAGES = f"""
SELECT DISTINCT message_id,
    CASE WHEN {_KNOWN_TYPE} AND event_data IS NOT NULL THEN event_type ELSE 'unrouted' END AS topic,
    notify_time, event_data
FROM event_feed
"""

PUBLISHED_ENVELOPES = f"""
SELECT message_id, event_type || '_topic' AS topic, event_data AS payload_text,
    strlen(event_data)::INT AS payload_bytes,
    strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S.%fZ') AS event_time_stamp
FROM event_feed WHERE {_KNOWN_TYPE} AND event_data IS NOT NULL
"""

SCORED_REQUESTS = f"""
SELECT request_id, received_at, probability, probability < 0.7 AS cancel_meeting
FROM ({REQUEST_PREDICTIONS})
JOIN (SELECT DISTINCT request_id, received_at FROM score_requests) USING (request_id)
WHERE valid
"""

FEED_HEALTH = f"""
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
    CASE WHEN {_KNOWN_TYPE} THEN event_type ELSE 'other' END AS topic,
    count(*) AS deliveries, count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (notify_time IS NULL) AS untimed,
    count(DISTINCT message_id) FILTER ({_LAG_SECONDS} > 3600) AS late, max({_LAG_SECONDS}) AS max_lag_seconds
FROM event_feed GROUP BY hour_start, topic
"""

FLIGHT_STATUS = f"""
SELECT flight_id, event_type AS status, notify_time AS status_time,
    origin, dest, dep_delay, arr_delay
FROM ({DECODED_MESSAGES}) WHERE {_KNOWN_TYPE} AND flight_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_id
    ORDER BY list_position(['arrived', 'wheelsoff', 'departed'], event_type),
        received_at DESC, message_id DESC
) = 1
"""

AIRPORT_DELAY_WINDOWS = f"""
SELECT origin, to_timestamp((floor(epoch(notify_time) / 900) - earlier) * 900) AS window_start,
    count(*) AS departures, avg(dep_delay) AS mean_dep_delay, max(dep_delay) AS max_dep_delay
FROM (SELECT *, unnest(range(4)) AS earlier FROM ({DECODED_MESSAGES}))
WHERE event_type = 'departed' AND origin IS NOT NULL AND dep_delay IS NOT NULL AND {_LAG_SECONDS} <= 3600
GROUP BY origin, window_start
"""

_SCORED_TAKEOFFS = logistic_scores_sql(f"""
    SELECT message_id, flight_id, notify_time, dep_delay, taxi_out, longest AS distance
    FROM ({DECODED_MESSAGES})
    LEFT JOIN (SELECT origin, dest, max(distance) AS longest FROM flights GROUP BY ALL)
        USING (origin, dest)
    WHERE event_type = 'wheelsoff' AND flight_id IS NOT NULL AND dep_delay + taxi_out IS NOT NULL
    """)

MEETING_ALERTS = f"""
SELECT message_id, flight_id, distance, probability, probability < 0.7 AS cancel_meeting
FROM ({_SCORED_TAKEOFFS})
"""

ALERT_OUTCOMES = f"""
SELECT alert.message_id, alert.flight_id, probability < 0.7 AS cancel_meeting, arr_delay, CASE
        WHEN arr_delay IS NULL THEN 'no_arrival'
        WHEN (probability < 0.7) = (arr_delay >= 15) THEN 'right'
        ELSE 'wrong'
    END AS outcome
FROM ({_SCORED_TAKEOFFS}) alert
LEFT JOIN (
    SELECT * FROM ({DECODED_MESSAGES}) WHERE event_type = 'arrived' AND arr_delay IS NOT NULL
) arrival ON arrival.flight_id = alert.flight_id
    AND epoch_us(arrival.notify_time) - epoch_us(alert.notify_time) BETWEEN 0 AND 86400000000
WHERE probability IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY alert.message_id ORDER BY arrival.received_at DESC, arrival.message_id DESC
) = 1
"""
