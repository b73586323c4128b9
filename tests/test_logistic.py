import json
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from blocktime.domain import CARRIERS, NUMERIC_FEATURES
from blocktime.jobs import logistic as jobs
from blocktime.models import logistic
from blocktime.models.logistic import (
    backtest_by_quarter,
    fit_logistic,
    fit_logistic_per_group,
)
from blocktime.models.model import build_logistic_model
from blocktime.models.scoring import predict_probability
from blocktime.models.store import load_model, save_new_version
from blocktime.operators.evaluation import (
    DECISION_METRICS_SCHEMA,
    compute_probability_metrics,
)
from blocktime.operators.frames import create_local_dataframe
from blocktime.operators.populations import filter_trainable
from blocktime.plans import training as plans
from blocktime.plans.features_sql import with_slots_sql
from blocktime.plans.inputs import load_flights_and_calendar
from blocktime.plans.inputs_sql import LABELLED_FLIGHTS, MODEL_FLIGHTS, TRAINABLE_ROWS
from blocktime.sources.tables import FolderSource, read_table
from tests.support import collect_records


def _design_matrix_and_labels(pdf):
    features = pdf[list(NUMERIC_FEATURES)].to_numpy()
    return np.column_stack([np.ones(len(pdf)), features]), pdf["ontime"].to_numpy(float)


def _log_loss(weights, features, labels):
    logits = features @ weights
    return np.mean(np.logaddexp(0, logits) - labels * logits)


def _fit_irls(features, labels):
    """Fit logistic regression in memory using iteratively reweighted least squares."""
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * (probs * (1 - probs))) @ features + 1e-8 * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(hessian, features.T @ (labels - probs))
    return weights


def _assert_optimal(row, train_pdf):
    features, labels = _design_matrix_and_labels(train_pdf)
    loss = _log_loss([row[name] for name in jobs.COEFFICIENTS_SCHEMA], features, labels)
    assert row["train_rows"] == len(train_pdf)
    assert loss <= _log_loss(_fit_irls(features, labels), features, labels) + 1e-7
    return loss


def _assert_evaluation_metrics(row, test_pdf):
    features, labels = _design_matrix_and_labels(test_pdf)
    cancel_mask = features @ [row[name] for name in jobs.COEFFICIENTS_SCHEMA] < np.log(
        0.7 / 0.3
    )
    expected = [
        cancel_mask.sum(),
        1 - labels[cancel_mask].mean(),
        (~cancel_mask).sum(),
        labels[~cancel_mask].mean(),
    ]
    assert [row[name] for name in DECISION_METRICS_SCHEMA] == pytest.approx(expected)
    assert row["test_rows"] == len(test_pdf)


def test_saved_model_is_optimal_and_matches_evaluated_model(
    spark, data_dir, sql, tmp_path
):
    (row,) = collect_records(
        jobs.train_evaluate_logistic(FolderSource(spark, data_dir), str(tmp_path))
    )
    flights_pdf = sql.sql(LABELLED_FLIGHTS).df()
    _assert_optimal(row, flights_pdf[flights_pdf["split"] == "train"])
    _assert_evaluation_metrics(row, flights_pdf[flights_pdf["split"] == "test"])
    saved_model = load_model(spark, str(tmp_path / "model"))
    assert saved_model.numbers == NUMERIC_FEATURES
    assert saved_model.coefficients() == [
        row[name] for name in jobs.COEFFICIENTS_SCHEMA
    ]
    evaluation = json.loads((tmp_path / "evaluation.json").read_text())
    assert evaluation == {name: row[name] for name in DECISION_METRICS_SCHEMA}


def test_fits_optimal_model_per_carrier(spark, data_dir, sql):
    flights_pdf = sql.sql(f"FROM ({LABELLED_FLIGHTS}) WHERE split = 'train'").df()
    results = collect_records(plans.logistic_by_carrier(spark, data_dir))
    assert [row["carrier"] for row in results] == list(CARRIERS)
    for row in results:
        carrier_pdf = flights_pdf[flights_pdf["carrier"] == row["carrier"]]
        assert row["loss"] == pytest.approx(_assert_optimal(row, carrier_pdf))
        assert row["ontime_rows"] == carrier_pdf["ontime"].sum()


def test_backtest_evaluates_each_quarter_with_model_trained_on_prior_quarters(
    spark, data_dir, sql
):
    flights_pdf = sql.sql(f"FROM ({MODEL_FLIGHTS}) WHERE fl_date IS NOT NULL").df()
    quarter = flights_pdf["fl_date"].dt.to_period("Q").dt.start_time.dt.date
    results = collect_records(plans.backtest_logistic(spark, data_dir))
    assert [row["quarter_start"] for row in results] == sorted(set(quarter))[1:]
    for row in results:
        _assert_optimal(row, flights_pdf[quarter < row["quarter_start"]])
        _assert_evaluation_metrics(row, flights_pdf[quarter == row["quarter_start"]])


def test_long_backtest_processes_each_distinct_feature_vector_once_per_quarter(
    spark, monkeypatch
):
    flights = spark.range(40 * 150).selectExpr(
        "add_months(DATE '2010-01-01', 3 * int(id / 150)) AS fl_date",
        "double(id % 5) AS dep_delay",
        "double(id % 3) AS taxi_out",
        "double(id % 2) AS distance",
        "int(pmod(xxhash64(id), 7) > id % 5) AS ontime",
    )
    original_solve, row_counts = logistic._solve, []

    def spy_solve(aggregated_df, *args):
        row_counts.append(aggregated_df.count())
        return original_solve(aggregated_df, *args)

    monkeypatch.setattr(logistic, "_solve", spy_solve)
    results = collect_records(backtest_by_quarter(flights))
    flights_pdf = flights.toPandas()
    assert len(results) == 39 and row_counts == [30, 39 * 30]
    for row in results:
        _assert_optimal(row, flights_pdf[flights_pdf["fl_date"] < row["quarter_start"]])


def test_saves_one_model_per_carrier(spark, sample_dir, tmp_path):
    results = collect_records(
        jobs.train_by_carrier(
            *load_flights_and_calendar(spark, sample_dir), str(tmp_path)
        )
    )
    assert {model_dir.name for model_dir in (tmp_path / "models").iterdir()} == set(
        CARRIERS
    )
    for row in results:
        saved_model = load_model(spark, f"{tmp_path}/models/{row['carrier']}")
        assert saved_model.coefficients() == [
            row[name] for name in jobs.COEFFICIENTS_SCHEMA
        ]


def test_refit_converges_to_maximum_likelihood_estimate(spark, data_dir, sql):
    labelled_pdf = sql.sql(TRAINABLE_ROWS).df()
    terms = collect_records(plans.refit_saved_logistic(spark, data_dir))
    assert [row["term"] for row in terms] == ["intercept", *NUMERIC_FEATURES]
    assert {row["train_rows"] for row in terms} == {len(labelled_pdf)}
    expected_weights = _fit_irls(*_design_matrix_and_labels(labelled_pdf))
    assert [row["new_weight"] for row in terms] == pytest.approx(
        expected_weights, rel=1e-3
    )


def test_refit_converges_from_poor_initial_weights_and_saves_new_version(
    spark, sample_dir, tmp_path
):
    labelled_df = read_table(spark, sample_dir, "modelvars")
    initial_weights = [0.0, 9.0, 9.0, 9.0]
    save_new_version(spark, build_logistic_model(initial_weights), str(tmp_path))
    jobs.refit_logistic(labelled_df, str(tmp_path))
    assert load_model(spark, str(tmp_path / "v1")).coefficients() == initial_weights
    report = json.loads((tmp_path / "v2" / "fit.json").read_text())
    assert report["converged"] and report["iterations"] < 15

    train_df = filter_trainable(labelled_df).withColumn(
        "x", array_to_vector(array(*NUMERIC_FEATURES))
    )
    mllib_model = LogisticRegression(featuresCol="x", labelCol="ontime").fit(train_df)
    refitted_weights = load_model(spark, str(tmp_path / "v2")).coefficients()
    assert refitted_weights == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], rel=1e-3
    )


def test_fit_handles_separable_constant_and_single_class_groups(spark):
    separable_rows = [(3, int(x > 4), float(x), 2.0 * x) for x in range(10)]
    constant_rows = [(7, int(x > 0), 5.0, 0.0) for x in range(4)]
    skipped_rows = [(8, 1, 1.0, 2.0), (None, 0, 1.0, 2.0), (None, 1, 2.0, 2.0)]
    schema = "g int, ontime int, a double, b double"
    df = create_local_dataframe(
        spark, separable_rows + constant_rows + skipped_rows, schema
    )
    fits = fit_logistic_per_group(df, col("g"), ["a", "b"])
    assert list(fits) == [3, 7] and all(fit.converged for fit in fits.values())
    assert fits[3].loss < 1e-6
    assert fits[7].loss == pytest.approx(-(0.75 * np.log(0.75) + 0.25 * np.log(0.25)))
    assert not fit_logistic(df.where("g = 3"), ["a", "b"], max_iterations=2).converged
    with pytest.raises(ValueError, match="no rows"):
        fit_logistic(df.where("g = 0"), ["a", "b"])


def test_fit_uses_low_variance_feature(spark):
    values = [(int(x > 2), 100_000 + x / 1000, 0.001) for x in range(10)]
    df = create_local_dataframe(spark, values, "ontime int, a double, constant double")
    scored_df = predict_probability(df, fit_logistic(df, ["a", "constant"]).model)
    assert compute_probability_metrics(scored_df).first()["loss"] < 1e-6


def test_categorical_weights_are_near_optimal_and_match_saved_model(
    spark, data_dir, sql, tmp_path
):
    labelled_df = read_table(spark, data_dir, "modelvars")
    weights = collect_records(
        jobs.train_categorical_logistic(labelled_df, str(tmp_path))
    )
    labelled_pdf = sql.sql(with_slots_sql(TRAINABLE_ROWS)).df().assign(intercept=1.0)
    slot_cols = {
        "carrier": "carrier_index",
        "origin": "origin_bucket",
        "dest": "dest_bucket",
    }
    counts = Counter(
        (name, slot)
        for name in slot_cols
        for slot in labelled_pdf[slot_cols[name]]
        if slot >= 0
    )
    counts.update(
        {(name, 0): len(labelled_pdf) for name in ("intercept", *NUMERIC_FEATURES)}
    )
    assert {
        (row["feature"], row["slot"]): row["row_count"] for row in weights
    } == counts

    def encode_feature(feature, slot):
        return (
            labelled_pdf[slot_cols[feature]] == slot
            if feature in slot_cols
            else labelled_pdf[feature]
        )

    features = np.column_stack(
        [encode_feature(row["feature"], row["slot"]) for row in weights]
    )
    labels = labelled_pdf["ontime"].to_numpy(float)
    loss = _log_loss([row["weight"] for row in weights], features, labels)
    assert (
        loss <= _log_loss(_fit_irls(features, labels), features, labels) + 0.005 < 0.3
    )
    scored_df = predict_probability(
        filter_trainable(labelled_df), load_model(spark, f"{tmp_path}/model")
    )
    assert compute_probability_metrics(scored_df).first()["loss"] == pytest.approx(
        loss, rel=1e-4
    )
