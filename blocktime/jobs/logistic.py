"""Batch jobs that train logistic regression models."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from blocktime import storage
from blocktime.domain import CARRIERS, NUMERIC_FEATURES
from blocktime.functions.categories import index_vocabulary
from blocktime.models.categorical import fit_categorical_logistic, build_weight_table
from blocktime.models.logistic import fit_logistic, fit_logistic_per_group
from blocktime.models.scoring import predict_probability
from blocktime.models.store import (
    get_latest_version_path,
    load_model,
    save_model,
    save_new_version,
)
from blocktime.operators.evaluation import evaluate_decisions
from blocktime.operators.frames import create_local_dataframe
from blocktime.operators.populations import (
    filter_trainable,
    get_model_flights,
    split_by_day,
)
from blocktime.schemas import to_ddl
from blocktime.sinks.files import write_metrics
from blocktime.sources.tables import Source

log = logging.getLogger(__name__)

COEFFICIENTS_SCHEMA = dict.fromkeys(
    ["intercept", *(f"w_{name}" for name in NUMERIC_FEATURES)], "double"
)


def train_evaluate_logistic(
    source: Source,
    output: str,
    flights_table: str = "flights",
    days_table: str = "traindays",
) -> DataFrame:
    """Fit on training days, save the model, and evaluate the saved model's decisions on test days.

    Writes ``model`` and ``evaluation.json``. Returns one row with the train and test row counts,
    the coefficients and the evaluation metrics.
    """
    spark = source.spark
    flights = get_model_flights(source.read("flights", flights_table))
    traindays = source.read("traindays", days_table)
    fit = fit_logistic(split_by_day(flights, traindays, train=True))
    model = load_model(spark, save_model(spark, fit.model, f"{output}/model"))
    scored_df = predict_probability(
        split_by_day(flights, traindays, train=False), model
    )
    return write_metrics(
        evaluate_decisions(scored_df), f"{output}/evaluation.json"
    ).select(
        lit(fit.rows).cast("bigint").alias("train_rows"),
        (col("total_cancel") + col("total_noncancel")).alias("test_rows"),
        *(
            lit(value).alias(name)
            for name, value in zip(COEFFICIENTS_SCHEMA, model.coefficients())
        ),
        "*",
    )


def refit_logistic(labelled_df: DataFrame, versions_dir: str) -> DataFrame:
    """Warm-start from the latest model in ``versions_dir``, and save the result as a new version.

    ``fit.json`` next to the new model records the iteration count and whether the fit converged.
    Returns the old and new weight of each term.
    """
    spark = labelled_df.sparkSession
    old_model = load_model(spark, get_latest_version_path(spark, versions_dir))
    fit = fit_logistic(
        filter_trainable(labelled_df), old_model.numbers, start=old_model
    )
    report = {
        name: getattr(fit, name) for name in ("rows", "loss", "iterations", "converged")
    }
    log.info("refitted the logistic model: %s", report)
    storage.write_json(
        spark, f"{save_new_version(spark, fit.model, versions_dir)}/fit.json", report
    )
    terms = zip(
        ["intercept", *old_model.numbers],
        old_model.coefficients(),
        fit.model.coefficients(),
    )
    return create_local_dataframe(
        spark,
        ((*term, fit.rows) for term in terms),
        "term string, old_weight double, new_weight double, train_rows bigint",
    )


def train_by_carrier(
    flights: DataFrame, traindays: DataFrame, output: str
) -> DataFrame:
    """Fit and save a model for each known carrier whose training data contains both classes."""
    spark = flights.sparkSession
    carrier = col("carrier")
    train_df = split_by_day(
        get_model_flights(flights).filter(carrier.isin(*CARRIERS)), traindays, True
    )
    summary_rows = []
    for index, fit in fit_logistic_per_group(
        train_df, index_vocabulary(carrier)
    ).items():
        carrier_code = CARRIERS[index]
        save_model(spark, fit.model, f"{output}/models/{carrier_code}")
        summary_rows.append(
            (
                carrier_code,
                fit.rows,
                fit.ontime_rows,
                *fit.model.coefficients(),
                fit.loss,
            )
        )
    counts_ddl = "carrier string, train_rows bigint, ontime_rows bigint"
    return create_local_dataframe(
        spark, summary_rows, f"{counts_ddl}, {to_ddl(COEFFICIENTS_SCHEMA)}, loss double"
    )


def train_categorical_logistic(labelled_df: DataFrame, output: str) -> DataFrame:
    """Fit and save a model with one weight per carrier and bucket, and return the saved weights."""
    spark = labelled_df.sparkSession
    train_df = filter_trainable(labelled_df)
    model_path = save_model(
        spark, fit_categorical_logistic(train_df), f"{output}/model"
    )
    return build_weight_table(train_df, load_model(spark, model_path))
