import json
from datetime import date

from blocktime.operators.drift import compute_request_drift
from tests.support import assert_rows, make_table, utc


def _make_inputs(delay, carrier):
    numeric_features = {"dep_delay": float(delay), "taxi_out": 1.0, "distance": 1.0}
    return numeric_features | {"carrier": carrier, "origin": "", "dest": ""}


def _make_requests_df(spark, *inputs):
    bodies = [
        json.dumps({name.upper(): value for name, value in row.items()})
        for row in inputs
    ]
    received_at = utc("2023-11-03 00:00")
    rows = [
        {"request_id": n, "received_at": received_at, "body": body}
        for n, body in enumerate(bodies)
    ]
    return make_table(
        spark, "score_requests", [*rows, rows[0], {"request_id": -1, "body": "[]"}]
    )


def test_max_distribution_gap_considers_values_only_in_baseline(spark):
    baseline = [_make_inputs(delay, carrier) for delay, carrier in enumerate("AAABC")]
    labelled_df = make_table(
        spark, "modelvars", (row | {"ontime": 1, "origin": None} for row in baseline)
    )
    requests = _make_requests_df(
        spark, _make_inputs(3.5, "B"), _make_inputs(4, "C"), _make_inputs(9, "a")
    )
    drift_df = compute_request_drift(requests, labelled_df, limit=0.6)
    assert_rows(
        drift_df.filter("feature IN ('dep_delay', 'carrier', 'origin')").drop(
            "request_date"
        ),
        [
            ("dep_delay", 3, 5, 0.8, 1, True),
            ("carrier", 3, 5, 0.6, 1, False),
            ("origin", 3, 5, 0.0, 0, False),
        ],
    )


def test_drift_metrics_are_null_for_empty_baseline(spark):
    drift_df = compute_request_drift(
        _make_requests_df(spark, _make_inputs(1, "A")),
        make_table(spark, "modelvars", []),
    )
    assert_rows(
        drift_df.drop("feature"), [(date(2023, 11, 3), 1, 0, None, None, None)] * 6
    )
