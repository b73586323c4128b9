"""DuckDB reference SQL for the queries in :mod:`blocktime.plans.decisions`."""

from blocktime.plans.inputs_sql import TRAINING_FLIGHTS, decision_metrics_sql


def _rate_grid_sql(group_key: str) -> str:
    """Build SQL for the on-time rate grid per ``group_key``, including the unbounded last band."""
    return f"""
    WITH training AS (
        SELECT {group_key} AS scope, distance, dep_delay, ontime
        FROM ({TRAINING_FLIGHTS}) WHERE distance IS NOT NULL
    ), ranked AS (
        SELECT scope, distance, count(*) OVER (PARTITION BY scope ORDER BY distance) AS at_or_below,
            count(*) OVER (PARTITION BY scope) AS n
        FROM training
    ), edges AS (
        SELECT DISTINCT scope, min(distance) AS dist_thresh
        FROM (SELECT *, unnest([0, 20, 40, 60, 80]) AS pct FROM ranked)
        WHERE 100 * at_or_below >= pct * n GROUP BY scope, pct
    ), bands AS (
        SELECT *, lead(dist_thresh) OVER (PARTITION BY scope ORDER BY dist_thresh) AS dist_upper
        FROM edges
    )
    SELECT scope, dist_thresh, dist_upper, floor(dep_delay) AS delay_thresh, count(*) AS flights,
        sum(ontime)::BIGINT AS ontime, sum(ontime) / count(*) AS frac_ontime
    FROM training JOIN bands USING (scope)
    WHERE distance >= dist_thresh AND (distance < dist_upper OR dist_upper IS NULL)
        AND dep_delay >= 10 AND dep_delay < 19
    GROUP BY scope, dist_thresh, dist_upper, delay_thresh
    """


def _thresholds_sql(group_key: str) -> str:
    return f"""
    SELECT * EXCLUDE (ontime), abs(frac_ontime - 0.7::DOUBLE) AS score FROM ({_rate_grid_sql(group_key)})
    QUALIFY row_number() OVER (PARTITION BY scope, dist_thresh ORDER BY score, delay_thresh) = 1
    """


ONTIME_RATE_GRID = f"SELECT * EXCLUDE (scope) FROM ({_rate_grid_sql('0')}) WHERE dist_upper IS NOT NULL"

OPEN_DECISION_TABLE = f"SELECT * EXCLUDE (scope) FROM ({_thresholds_sql('0')})"

EXACT_DECISION_TABLE = (
    f"SELECT * FROM ({OPEN_DECISION_TABLE}) WHERE dist_upper IS NOT NULL"
)

DECISION_TABLES_BY_ORIGIN = (
    f"SELECT * RENAME (scope AS origin) FROM ({_thresholds_sql('origin')})"
)

CANCEL_DECISIONS = f"""
SELECT flight_id, dist_thresh, delay_thresh, dep_delay > delay_thresh AS cancel_meeting
FROM flights LEFT JOIN ({EXACT_DECISION_TABLE}) ON distance >= dist_thresh AND distance < dist_upper
"""

DECISION_METRICS_BY_BAND = f"""
SELECT dist_thresh, delay_thresh, {decision_metrics_sql("cancel_meeting")}
FROM ({CANCEL_DECISIONS})
JOIN (SELECT *, CASE WHEN arr_delay < 15 THEN 1 ELSE 0 END AS ontime FROM flights) USING (flight_id)
JOIN traindays USING (fl_date)
WHERE NOT is_train_day AND cancel_meeting IS NOT NULL
GROUP BY dist_thresh, delay_thresh
"""

DECISION_METRICS_BY_ORIGIN = f"""
SELECT origin, {decision_metrics_sql("dep_delay > delay_thresh")}
FROM (SELECT *, CASE WHEN arr_delay < 15 THEN 1 ELSE 0 END AS ontime FROM flights)
JOIN traindays USING (fl_date) JOIN ({DECISION_TABLES_BY_ORIGIN}) USING (origin)
WHERE NOT is_train_day AND dep_delay IS NOT NULL
    AND distance >= dist_thresh AND distance < coalesce(dist_upper, 'Infinity')
GROUP BY origin
"""
