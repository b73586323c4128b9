"""Queries for scoring with saved models and evaluating them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blocktime.domain import HISTORY_METRICS, REJECT_REASON
from blocktime.jobs import scoring as jobs
from blocktime.models import scoring
from blocktime.models.store import (
    load_catalog_epoch_models,
    load_catalog_models,
    save_model,
)
from blocktime.operators import drift, evaluation
from blocktime.operators.frames import ensure_min_partitions
from blocktime.operators.histories import collect_metric_histories
from blocktime.operators.populations import (
    filter_trainable,
    get_model_flights,
    split_by_day,
)
from blocktime.plans.inputs import (
    DEEP_MODEL,
    LOGISTIC_MODEL,
    SIMPLE_MODEL,
    load_flights_and_calendar,
    load_labelled_flights,
    load_saved_model,
)
from blocktime.session import new_run_folder
from blocktime.sinks.files import write_metrics, write_parquet
from blocktime.sources.requests import read_score_requests, validate_requests
from blocktime.sources.tables import read_table

# Distance grid for the response curve, and the fixed values of the other features.
CURVE_DISTANCES = range(10, 2000, 10)
CURVE_SCENARIO = {"dep_delay": 20.0, "taxi_out": 10.0}


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and six feature values of each distinct prediction request."""
    requests = read_score_requests(
        spark, ensure_min_partitions(read_table(spark, data_dir, "score_requests"))
    )
    return validate_requests(requests).drop("body").distinct()


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feature drift of the requests, using the labelled table as the baseline."""
    requests = ensure_min_partitions(read_table(spark, data_dir, "score_requests"))
    return drift.compute_request_drift(
        requests, read_table(spark, data_dir, "modelvars")
    )


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the on-time probability of each distinct valid request with the deep network."""
    output_dir = new_run_folder(spark, "predictions")
    model_dir = save_model(
        spark, load_saved_model(spark, data_dir, DEEP_MODEL), f"{output_dir}/model"
    )
    requests = ensure_min_partitions(read_table(spark, data_dir, "score_requests"))
    return jobs.predict_requests(spark, requests, model_dir, output_dir).select(
        "request_id", col(REJECT_REASON).isNull().alias("valid"), "probability"
    )


def score_flights_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's probability, label and recommendation per scorable flight."""
    flights = read_table(spark, data_dir, "flights")
    output_dir = new_run_folder(spark, "scores")
    return jobs.score_flights(
        flights, load_saved_model(spark, data_dir, LOGISTIC_MODEL), output_dir
    )


def score_modelvars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows with the simple and deep networks and flag differing recommendations."""
    output_dir = new_run_folder(spark, "scores")
    model_names = {"p_simple": SIMPLE_MODEL, "p_deep": DEEP_MODEL}
    models = load_catalog_models(
        read_table(spark, data_dir, "saved_models"), list(model_names.values())
    )
    model_dirs = {
        column: save_model(spark, models[name], f"{output_dir}/{name}")
        for column, name in model_names.items()
    }
    modelvars = ensure_min_partitions(read_table(spark, data_dir, "modelvars"))
    return jobs.compare_recommendations(modelvars, "row_id", model_dirs, output_dir)


def response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logistic probability by distance, for a fixed scenario and averaged over all rows."""
    modelvars = read_table(spark, data_dir, "modelvars")
    model = load_saved_model(spark, data_dir, LOGISTIC_MODEL)
    return scoring.compute_response_curve(
        modelvars, model, "distance", CURVE_DISTANCES, CURVE_SCENARIO
    )


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy, accuracy and RMSE of the three deployed models on labelled data."""
    model_names = [LOGISTIC_MODEL, SIMPLE_MODEL, DEEP_MODEL]
    models = load_catalog_models(
        read_table(spark, data_dir, "saved_models"), model_names
    )
    labelled = filter_trainable(
        ensure_min_partitions(read_table(spark, data_dir, "modelvars"))
    )
    return scoring.evaluate_models(labelled, models)


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test metrics for every saved epoch of the deep network."""
    models = load_catalog_epoch_models(
        read_table(spark, data_dir, "saved_models"), "deep"
    )
    output_dir = new_run_folder(spark, "curves")
    flights, train_days = load_flights_and_calendar(spark, data_dir)
    curves = scoring.compute_learning_curves(
        split_by_day(get_model_flights(ensure_min_partitions(flights)), train_days),
        models,
    )
    curves = write_parquet(curves, f"{output_dir}/curves")
    write_metrics(
        collect_metric_histories(curves).select(*HISTORY_METRICS),
        f"{output_dir}/history.json",
    )
    return curves


def _score_test_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_saved_model(spark, data_dir, LOGISTIC_MODEL)
    flights = load_labelled_flights(spark, data_dir, train=False)
    scored = scoring.predict_probability(flights, model)
    return scored.withColumn("log_odds", scoring.linear_score(model))


def evaluate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic model's recommendations on the test set at the 70% threshold."""
    metrics = evaluation.evaluate_decisions(_score_test_flights(spark, data_dir))
    return write_metrics(
        metrics, f"{new_run_folder(spark, 'evaluation')}/evaluation.json"
    )


def sweep_cancel_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and accuracy of cancel decisions on the test set at each threshold."""
    return evaluation.sweep_thresholds(_score_test_flights(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model's binned test set probabilities with observed on-time rates."""
    return evaluation.compute_calibration_bins(_score_test_flights(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's exact ROC AUC on the test set."""
    return evaluation.compute_roc_auc(_score_test_flights(spark, data_dir), "log_odds")
