"""Queries for training models and analysing logged training runs."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.jobs import logistic, networks, promotion, training_tables
from blocktime.models.logistic import backtest_by_quarter
from blocktime.models.network import TrainingSchedule, TrainingState
from blocktime.models.scoring import predict_probability
from blocktime.models.store import save_new_version
from blocktime.operators.frames import ensure_min_partitions
from blocktime.operators.histories import (
    find_early_stop_epochs,
    collect_metric_histories,
)
from blocktime.operators.populations import (
    filter_trainable,
    get_model_flights,
    split_by_day,
)
from blocktime.plans.inputs import (
    DEEP_MODEL,
    LOGISTIC_MODEL,
    load_flights_and_calendar,
    load_labelled_flights,
    load_saved_model,
)
from blocktime.session import new_run_folder
from blocktime.sinks.files import write_json_lines
from blocktime.sources.tables import FolderSource, read_table

# The saved deep network epoch to resume training from, and the final epoch of each resumed run.
RESUME_FROM_EPOCH = 3
RUN_END_EPOCHS = (5, 6)


def archives_to_training_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw archives to labelled flights, each with its training-day flag."""
    archives = read_table(spark, data_dir, "monthly_archives")
    output_dir = new_run_folder(spark, "tables")
    return training_tables.archives_to_training_tables(
        spark, archives, output_dir, run_id="initial"
    )


def train_evaluate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model on training days and evaluate its recommendations on test days."""
    output_dir = new_run_folder(spark, "logistic")
    return logistic.train_evaluate_logistic(FolderSource(spark, data_dir), output_dir)


def refit_saved_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved logistic model on labelled rows and return the coefficient changes."""
    versions_dir = new_run_folder(spark, "logistic")
    save_new_version(
        spark, load_saved_model(spark, data_dir, LOGISTIC_MODEL), versions_dir
    )
    return logistic.refit_logistic(
        read_table(spark, data_dir, "modelvars"), versions_dir
    )


def logistic_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic model per known carrier on that carrier's training flights."""
    output_dir = new_run_folder(spark, "carriers")
    return logistic.train_by_carrier(
        *load_flights_and_calendar(spark, data_dir), output_dir
    )


def backtest_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model on each quarter after retraining it on earlier flights."""
    return backtest_by_quarter(
        get_model_flights(read_table(spark, data_dir, "flights"))
    )


def fit_categorical_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable logistic model with carrier, airport bucket and numeric weights."""
    labelled = read_table(spark, data_dir, "modelvars")
    return logistic.train_categorical_logistic(
        labelled, new_run_folder(spark, "categorical")
    )


def _train_and_score(spark: SparkSession, data_dir: str, model_kind: str) -> DataFrame:
    output_dir = new_run_folder(spark, model_kind)
    splits = networks.export_splits(
        ensure_min_partitions(read_table(spark, data_dir, "modelvars")), output_dir
    )
    train_files, val_files = (
        networks.get_split_glob(output_dir, split) for split in ("train", "val")
    )
    model = networks.train_network(
        spark, train_files, val_files, model_kind, output_dir
    )
    scored = predict_probability(filter_trainable(splits), model)
    return scored.select("row_id", "split", "ontime", "probability")


def train_simple_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single-unit network on the train split and score every usable labelled row."""
    return _train_and_score(spark, data_dir, "simple")


def train_deep_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a deep network on the train split and score every usable labelled row."""
    return _train_and_score(spark, data_dir, "deep")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test flights and requests with the deployed, retrained and better of the two models."""
    output_dir = new_run_folder(spark, "promotion")
    models_dir = f"{output_dir}/models"
    promotion.deploy_model(
        spark, load_saved_model(spark, data_dir, DEEP_MODEL), models_dir
    )
    flights, train_days = load_flights_and_calendar(spark, data_dir)
    test_flights = split_by_day(
        get_model_flights(flights), train_days.distinct(), train=False
    )
    labelled, requests = (
        ensure_min_partitions(read_table(spark, data_dir, name))
        for name in ("modelvars", "score_requests")
    )
    return promotion.retrain_and_promote(
        labelled, test_flights, requests, models_dir, output_dir, "initial"
    )


def resume_deep_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a saved deep network for three more epochs across two runs and return its history."""
    flights = load_labelled_flights(spark, data_dir)
    model = load_saved_model(spark, data_dir, f"deep_{RESUME_FROM_EPOCH:02}")
    initial_state = TrainingState.starting_from(model, RESUME_FROM_EPOCH)
    output_dir = new_run_folder(spark, "deep")
    for last_epoch in RUN_END_EPOCHS:
        schedule = TrainingSchedule(last_epoch, patience=None)
        history = networks.resume_training(
            flights, "flight_id", initial_state, schedule, output_dir
        )
    return history


def compare_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic, simple and deep model recommendations on the same train/test split."""
    flights = load_labelled_flights(spark, data_dir)
    return networks.compare_models(
        flights, "flight_id", new_run_folder(spark, "comparison")
    )


def export_learned_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new deep network and export its carrier and airport embeddings."""
    labelled = read_table(spark, data_dir, "modelvars")
    return networks.export_embeddings(labelled, new_run_folder(spark, "embeddings"))


def early_stop_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the early-stopping epoch of each logged run, with a patience of three epochs."""
    return find_early_stop_epochs(read_table(spark, data_dir, "training_history"))


def export_training_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each logged run's per-epoch metrics as one JSON object and read them back."""
    histories = collect_metric_histories(
        read_table(spark, data_dir, "training_history"), by=["run_id"]
    )
    return write_json_lines(histories, new_run_folder(spark, "histories"))
