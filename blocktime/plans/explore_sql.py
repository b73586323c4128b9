"""DuckDB reference SQL for the queries in :mod:`blocktime.plans.explore`."""

from blocktime.plans.inputs_sql import TRAINING_FLIGHTS

TRAINING_SET = f"""
SELECT flight_id, fl_date, distance, dep_delay, arr_delay, ontime FROM ({TRAINING_FLIGHTS})
"""

FLIGHT_PREVIEW = """
SELECT * FROM flights WHERE dep_delay > -20 AND distance < 2000 ORDER BY flight_id LIMIT 5
"""

ONTIME_BY_SPLIT = """
WITH assigned AS (
    SELECT flight_id, dep_delay, arr_delay,
        CASE is_train_day WHEN true THEN 'train' WHEN false THEN 'test' ELSE 'neither' END AS split
    FROM flights LEFT JOIN (SELECT * FROM traindays WHERE is_train_day IS NOT NULL) USING (fl_date)
)
SELECT split, count(flight_id) AS flights, count(dep_delay) AS departed,
    count(dep_delay) FILTER (arr_delay < 15) AS ontime, ontime / nullif(departed, 0) AS frac_ontime
FROM (VALUES ('train'), ('test'), ('neither')) splits(split) LEFT JOIN assigned USING (split)
GROUP BY split
"""

CALENDAR_PROBLEMS = """
SELECT fl_date, count(DISTINCT flight_id) AS flights,
    count(*) FILTER (is_train_day) // count(DISTINCT flight_id) AS train_matches,
    count(*) FILTER (NOT is_train_day) // count(DISTINCT flight_id) AS test_matches,
    ['in_neither_set', 'repeated', 'in_both_sets'][count(DISTINCT is_train_day) + 1] AS problem
FROM flights LEFT JOIN traindays USING (fl_date)
WHERE fl_date IS NOT NULL GROUP BY fl_date HAVING train_matches + test_matches <> 1
"""

_COMPLETED_TRAINING_FLIGHTS = """
SELECT * FROM flights JOIN traindays USING (fl_date)
WHERE is_train_day AND cancelled = 0 AND diverted = 0
"""

_MODEL_COLUMNS = ("arr_delay", "dep_delay", "distance", "taxi_out")

COLUMN_SUMMARIES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS value_count, avg({name}) AS mean,
        stddev_samp({name}) AS stddev, min({name}) AS min_value, max({name}) AS max_value
    FROM ({_COMPLETED_TRAINING_FLIGHTS})
    """ for name in _MODEL_COLUMNS)

COLUMN_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count({col_a} + {col_b}) AS pairs,
        nullif(corr({col_a}, {col_b}), 'NaN') AS correlation
    FROM ({_COMPLETED_TRAINING_FLIGHTS})
    """ for col_a in _MODEL_COLUMNS for col_b in _MODEL_COLUMNS if col_a < col_b)

FLIGHTS_BY_DELAY = f"""
SELECT row_number() OVER (ORDER BY dep_delay DESC, flight_id) AS place, * FROM ({TRAINING_SET})
"""

MOST_DELAYED_FLIGHTS = f"""
SELECT * REPLACE (place::INT AS place) FROM ({FLIGHTS_BY_DELAY}) WHERE place <= 5
"""

EXPLORATION_FLIGHTS = f"""
SELECT * FROM ({TRAINING_SET}) WHERE distance < 2000 AND dep_delay > -20 AND dep_delay < 30
"""

HEXAGON_COUNTS = f"""
WITH ranges AS (
    SELECT distance, dep_delay,
        min(distance) OVER () AS x0, max(distance) OVER () - min(distance) OVER () AS dx,
        min(dep_delay) OVER () AS y0, max(dep_delay) OVER () - min(dep_delay) OVER () AS dy
    FROM ({EXPLORATION_FLIGHTS})
), scaled AS (
    SELECT *, if(dx = 0, 0, 20 * (distance - x0) / dx) AS u,
        if(dy = 0, 0, 11 * (dep_delay - y0) / dy) AS v
    FROM ranges
), candidates AS (
    SELECT *, [floor(u + 0.5), floor(v + 0.5)] AS a,
        [least(floor(u) + 0.5, 19.5), least(floor(v) + 0.5, 10.5)] AS b
    FROM scaled
), nearest AS (
    SELECT *, if((u - b[1]) ** 2 + 3 * (v - b[2]) ** 2 - (u - a[1]) ** 2 - 3 * (v - a[2]) ** 2
        > 1e-9, a, b) AS centre
    FROM candidates
)
SELECT (2 * centre[1])::INT AS hex_x, (2 * centre[2])::INT AS hex_y,
    x0 + centre[1] * dx / 20 AS center_distance, y0 + centre[2] * dy / 11 AS center_delay,
    count(*) AS flights
FROM nearest GROUP BY ALL
"""

HISTOGRAMS = f"""
WITH observed AS (
    UNPIVOT (SELECT distance, dep_delay FROM ({EXPLORATION_FLIGHTS}))
    ON distance, dep_delay INTO NAME column_name VALUE x
), ranges AS (
    SELECT column_name, min(x) AS low, max(x) - min(x) AS width FROM observed GROUP BY ALL
), counts AS (
    SELECT column_name, if(width = 0, 0, least(floor(20 * (x - low) / width), 19)) AS bin,
        count(*) AS n
    FROM observed JOIN ranges USING (column_name) GROUP BY ALL
)
SELECT column_name, bin::INT AS bin, low + width * bin / 20 AS bin_low,
    low + width * (bin + 1) / 20 AS bin_high, coalesce(n, 0) AS flights
FROM (SELECT *, unnest(range(20)) AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
"""

EXACT_QUINTILE_EDGES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {percentile} AS pct, count(*) AS value_count,
        min(x) FILTER (100 * at_or_below >= {percentile} * n) AS edge
    FROM (
        SELECT {name} AS x, count(*) OVER (ORDER BY {name}) AS at_or_below, count(*) OVER () AS n
        FROM ({TRAINING_SET}) WHERE {name} IS NOT NULL
    )
    """ for name in ("distance", "dep_delay") for percentile in (0, 20, 40, 60, 80))
