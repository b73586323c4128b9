"""DuckDB SQL equivalents of the queries in :mod:`blocktime.plans.scoring`."""

from blocktime.plans.features_sql import with_network_inputs_sql
from blocktime.plans.inputs_sql import (
    LABELLED_FLIGHTS,
    LOG_ODDS,
    SCORABLE_ROWS,
    TRAINABLE_ROWS,
    decision_metrics_sql,
    json_number_sql,
    json_object_sql,
    json_string_sql,
)


def logistic_scores_sql(source_query: str) -> str:
    """Build SQL that adds the saved logistic model's ``log_odds`` and ``probability``."""
    return f"""
    SELECT *, 1 / (1 + exp(-log_odds)) AS probability
    FROM (SELECT *, {LOG_ODDS} AS log_odds FROM ({source_query}))
    """


def network_scores_sql(
    source_query: str, model_filter: str, input_sizes: tuple[int, ...]
) -> str:
    """Build SQL that adds the ``probability`` from each network matching ``model_filter``.

    ``input_sizes`` gives the number of inputs to each layer.
    """
    query = with_network_inputs_sql(source_query, model_filter)
    for layer_index, input_size in enumerate(input_sizes, start=1):
        weighted_sum = " + ".join(
            f"inputs[{i}] * kernel[{i}][j]" for i in range(1, input_size + 1)
        )
        activation = f"bias[j] + {weighted_sum}"
        if layer_index < len(input_sizes):
            activation = f"greatest({activation}, 0)"
        query = f"""
        SELECT * EXCLUDE (kernel, bias)
            REPLACE ([{activation} FOR j IN generate_series(1, len(bias))] AS inputs)
        FROM (SELECT *, unnest(layers[{layer_index}]) FROM ({query}))
        """
    return f"""
    SELECT * EXCLUDE (layers, inputs), 1 / (1 + exp(-inputs[1])) AS probability FROM ({query})
    """


def _simple_scores_sql(source_query: str) -> str:
    return network_scores_sql(source_query, "model_name = 'simple_10'", (12,))


def deep_scores_sql(
    source_query: str, model_filter: str = "model_name = 'deep_10'"
) -> str:
    """Build SQL that adds the deep network's ``probability``."""
    return network_scores_sql(source_query, model_filter, (12, 64, 8))


def _metrics_sql(prefix: str = "", condition: str = "true") -> str:
    clipped = "least(greatest(probability, 1e-7), 1 - 1e-7)"
    return f"""
    avg(-ln(if(ontime = 1, {clipped}, 1 - {clipped}))) FILTER ({condition}) AS {prefix}loss,
    avg(((probability > 0.5) = (ontime = 1))::INT) FILTER ({condition}) AS {prefix}accuracy,
    sqrt(avg((probability - ontime) ** 2) FILTER ({condition})) AS {prefix}rmse
    """


_REQUEST_VALUES = {
    **{key: json_number_sql(key) for key in ("DEP_DELAY", "TAXI_OUT", "DISTANCE")},
    **{key: json_string_sql(key) for key in ("CARRIER", "ORIGIN", "DEST")},
}
_VALIDATION_ERROR_CASES = " ".join(
    f"WHEN {value} IS NULL THEN '{key}'" for key, value in _REQUEST_VALUES.items()
)
_VALUES_IF_VALID = ", ".join(
    f"CASE WHEN fault IS NULL THEN {value} END AS {key.lower()}"
    for key, value in _REQUEST_VALUES.items()
)

VALIDATED_REQUESTS = f"""
WITH documents AS (
    SELECT request_id, {json_object_sql("body")} AS doc FROM (SELECT DISTINCT * FROM score_requests)
)
SELECT request_id, CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN fault IS NULL THEN 'ok'
        WHEN coalesce(json_type(doc, '$.' || fault), 'NULL') = 'NULL' THEN 'missing_field'
        ELSE 'wrong_type'
    END AS status,
    CASE WHEN doc IS NOT NULL THEN fault END AS bad_field, {_VALUES_IF_VALID}
FROM (SELECT *, CASE {_VALIDATION_ERROR_CASES} END AS fault FROM documents)
"""


def _feature_values_sql(table: str) -> str:
    numeric_exprs = [
        f"{name}, NULL, '{name}'" for name in ("dep_delay", "taxi_out", "distance")
    ]
    categorical_exprs = [
        f"NULL, coalesce({name}, ''), '{name}'"
        for name in ("carrier", "origin", "dest")
    ]
    return " UNION ALL ".join(
        f"SELECT {expr}, day FROM {table}" for expr in numeric_exprs + categorical_exprs
    )


REQUEST_DRIFT = f"""
WITH valid AS MATERIALIZED (
    SELECT DISTINCT v.*, timezone('UTC', received_at)::DATE AS day
    FROM ({VALIDATED_REQUESTS}) v JOIN score_requests USING (request_id) WHERE status = 'ok'
),
baseline AS (SELECT *, NULL::DATE AS day FROM ({TRAINABLE_ROWS})),
asked (number, code, feature, day) AS ({_feature_values_sql("valid")}),
known (number, code, feature, day) AS ({_feature_values_sql("baseline")}),
counts AS (
    SELECT request_date, feature, number, code, count_if(is_asked) AS a, count_if(NOT is_asked) AS k
    FROM (SELECT DISTINCT day AS request_date FROM valid)
    JOIN (SELECT *, true AS is_asked FROM asked UNION ALL SELECT *, false FROM known)
      ON NOT is_asked OR day IS NOT DISTINCT FROM request_date
    GROUP BY ALL
),
gaps AS (
    SELECT *, sum(a) OVER whole AS all_a, nullif(sum(k) OVER whole, 0) AS all_k,
        if(code IS NULL, sum(a) OVER so_far, a) AS own_a,
        if(code IS NULL, sum(k) OVER so_far, k) AS own_k
    FROM counts
    WINDOW whole AS (PARTITION BY request_date, feature),
        so_far AS (PARTITION BY request_date, feature ORDER BY number)
)
SELECT request_date, feature, sum(a)::BIGINT AS requests, sum(k)::BIGINT AS baseline_rows,
    max(abs(own_a / all_a - own_k / all_k)) AS drift,
    sum(if(k = 0 AND own_k IN (0, all_k), a, 0) + 0 * all_k)::BIGINT AS unseen,
    drift - 0.1 > 1e-9 AS drifted
FROM gaps GROUP BY request_date, feature
"""

REQUEST_PREDICTIONS = f"""
SELECT request_id, status IS NOT NULL AS valid, probability
FROM (SELECT DISTINCT request_id FROM score_requests)
LEFT JOIN ({deep_scores_sql(f"FROM ({VALIDATED_REQUESTS}) WHERE status = 'ok'")}) USING (request_id)
"""

LOGISTIC_FLIGHT_SCORES = f"""
SELECT flight_id, probability, (probability > 0.5)::INT AS predicted,
    probability < 0.7 AS cancel_meeting, CASE WHEN arr_delay < 15 THEN 1 ELSE 0 END AS ontime
FROM ({logistic_scores_sql("FROM flights")}) WHERE probability IS NOT NULL
"""

NETWORK_SCORES = f"""
SELECT row_id, s.probability AS p_simple, d.probability AS p_deep,
    (p_simple < 0.7) <> (p_deep < 0.7) AS advice_differs
FROM ({_simple_scores_sql(SCORABLE_ROWS)}) s JOIN ({deep_scores_sql(SCORABLE_ROWS)}) d USING (row_id)
"""

_CURVE_POINTS = """
SELECT *, unnest(range(10, 2000, 10))::INT AS distance FROM (
    SELECT dep_delay, taxi_out, false AS is_scenario FROM modelvars UNION ALL SELECT 20, 10, true
)
"""

RESPONSE_CURVE = f"""
SELECT distance, max(p) FILTER (is_scenario) AS probability,
    avg(p) FILTER (NOT is_scenario) AS mean_probability
FROM (SELECT distance, is_scenario, probability AS p FROM ({logistic_scores_sql(_CURVE_POINTS)}))
GROUP BY distance
"""

MODEL_METRICS = " UNION ALL ".join(
    f"SELECT '{name}' AS model_name, count(*) AS row_count, {_metrics_sql()} FROM ({scores_query})"
    for name, scores_query in {
        "logistic": logistic_scores_sql(TRAINABLE_ROWS),
        "simple_10": _simple_scores_sql(TRAINABLE_ROWS),
        "deep_10": deep_scores_sql(TRAINABLE_ROWS),
    }.items()
)

LEARNING_CURVES = f"""
SELECT epoch, {_metrics_sql("", "split = 'train'")}, {_metrics_sql("val_", "split = 'test'")}
FROM (SELECT epoch FROM saved_models WHERE kind = 'deep')
LEFT JOIN ({deep_scores_sql(LABELLED_FLIGHTS, "kind = 'deep'")}) USING (epoch)
GROUP BY epoch
"""

_TEST_SCORES = logistic_scores_sql(f"FROM ({LABELLED_FLIGHTS}) WHERE split = 'test'")

DECISION_METRICS = (
    f"SELECT {decision_metrics_sql('probability < 0.7')} FROM ({_TEST_SCORES})"
)

THRESHOLD_SWEEP = f"""
SELECT pct::INT AS threshold_pct, {decision_metrics_sql("probability < pct / 100")}
FROM range(1, 100) thresholds(pct) LEFT JOIN ({_TEST_SCORES}) ON true
GROUP BY pct
"""

CALIBRATION_BINS = f"""
SELECT least(floor(10 * probability), 9)::INT AS bin, count(*) AS flights,
    avg(probability) AS mean_probability, avg(ontime) AS frac_ontime
FROM ({_TEST_SCORES}) GROUP BY bin
"""

AREA_UNDER_ROC = f"""
SELECT count(*) FILTER (ontime = 1) AS ontime_rows, count(*) FILTER (ontime = 0) AS late_rows,
    (sum(mean_rank * ontime) - ontime_rows * (ontime_rows + 1) / 2)
        / nullif(ontime_rows * late_rows, 0) AS auc
FROM (
    SELECT ontime, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM ({_TEST_SCORES}) WINDOW by_score AS (ORDER BY log_odds)
)
"""
