"""DuckDB SQL fragments shared by the reference queries."""

TRAINING_FLIGHTS = """
SELECT flights.*, CASE WHEN arr_delay < 15 THEN 1 ELSE 0 END AS ontime
FROM flights JOIN traindays USING (fl_date)
WHERE is_train_day AND dep_delay IS NOT NULL
"""

MODEL_FLIGHTS = """
SELECT *, CASE WHEN arr_delay < 15 THEN 1 ELSE 0 END AS ontime
FROM flights
WHERE cancelled = 0 AND diverted = 0 AND dep_delay + taxi_out + distance + arr_delay IS NOT NULL
"""

LABELLED_FLIGHTS = f"""
SELECT f.*, CASE WHEN is_train_day THEN 'train' ELSE 'test' END AS split
FROM ({MODEL_FLIGHTS}) f JOIN traindays USING (fl_date)
WHERE is_train_day IS NOT NULL
"""

SCORABLE_ROWS = (
    "SELECT * FROM modelvars WHERE dep_delay + taxi_out + distance IS NOT NULL"
)

TRAINABLE_ROWS = f"SELECT * FROM ({SCORABLE_ROWS}) WHERE ontime IN (0, 1)"

CARRIER_INDEX = """
coalesce(list_position(
    string_split('9E AA AS B6 DL F9 WN G4 HA MQ NK YX OO OH UA', ' '), carrier) - 1, -1)::INT
"""

LOG_ODDS = """(
SELECT layers[1].bias[1] + dep_delay * layers[1].kernel[1][1] + taxi_out * layers[1].kernel[2][1]
    + distance * layers[1].kernel[3][1]
FROM saved_models WHERE model_name = 'logistic'
)"""


def hash_bucket_sql(column: str, num_buckets: int | str) -> str:
    """Build SQL for the MD5 hash bucket of ``column``, or -1 if it is null or empty."""
    digest = f"('0x' || substr(md5({column}), 1, 8))::BIGINT"
    return f"(CASE WHEN {column} <> '' THEN {digest} % {num_buckets} ELSE -1 END)::INT"


def json_object_sql(column: str) -> str:
    """Build SQL that parses ``column`` as JSON, or gives null unless it is one valid object."""
    return f"CASE WHEN json_type(try_cast({column} AS JSON)) = 'OBJECT' THEN {column}::JSON END"


def json_string_sql(key: str) -> str:
    """Build SQL that extracts ``key`` from ``doc``, or null if it is not a string."""
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END"


def json_number_sql(key: str) -> str:
    """Build SQL that extracts ``key`` from ``doc``, or null if it is not a number."""
    is_number = f"json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast(doc ->> '$.{key}' AS DOUBLE) END"


def json_integer_sql(key: str) -> str:
    """Build SQL that extracts ``key`` from ``doc``, or null if it is not a 64-bit integer."""
    is_integer = f"json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(doc ->> '$.{key}' AS BIGINT) END"


def decision_metrics_sql(cancel_condition: str) -> str:
    """Build SQL for the four aggregates that evaluate a cancel condition against ``ontime``."""
    return f"""
    count(*) FILTER ({cancel_condition}) AS total_cancel,
    coalesce(avg(1 - ontime) FILTER ({cancel_condition}), 0) AS correct_cancel,
    count(*) FILTER (NOT ({cancel_condition})) AS total_noncancel,
    coalesce(avg(ontime) FILTER (NOT ({cancel_condition})), 0) AS correct_noncancel
    """
