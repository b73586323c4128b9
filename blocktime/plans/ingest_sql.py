"""DuckDB reference SQL for the :mod:`blocktime.plans.ingest` queries that need no unzipping."""

LATEST_FLIGHT_REPORTS = """
SELECT fl_date, carrier, flight_number, origin, flight_id, dest, dep_delay, arr_delay, loaded_at
FROM flights
WHERE fl_date IS NOT NULL AND carrier || flight_number || origin IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fl_date, carrier, flight_number, origin ORDER BY loaded_at DESC, flight_id DESC
) = 1
"""
