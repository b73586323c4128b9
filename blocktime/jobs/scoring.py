"""Batch jobs that score with saved models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, least

from blocktime.domain import CANCEL_THRESHOLD
from blocktime.models.model import Model
from blocktime.models.scoring import (
    add_cancel_decision,
    score_requests,
    predict_label,
    predict_probability,
    probability,
)
from blocktime.models.store import load_model
from blocktime.operators.populations import filter_scorable, label_ontime
from blocktime.sinks.files import write_parquet
from blocktime.sinks.quarantine import write_with_quarantine
from blocktime.sources.requests import (
    RequestSource,
    read_score_requests,
    validate_requests,
)


def predict_requests(
    spark: SparkSession, requests: RequestSource, model_path: str, output: str
) -> DataFrame:
    """Score requests from JSON files or memory, write the predictions, and return them as read back.

    Retried requests are deduplicated. Invalid requests are quarantined with their reject reason,
    and are also returned, with a null probability.
    """
    validated_df = validate_requests(read_score_requests(spark, requests)).distinct()
    predictions_df = score_requests(validated_df, load_model(spark, model_path))
    return write_with_quarantine(predictions_df, f"{output}/predictions")


def score_flights(flights: DataFrame, model: Model, output: str) -> DataFrame:
    """Write each scorable flight's probability, predicted label, cancel decision and true label."""
    scored_df = add_cancel_decision(
        predict_label(predict_probability(filter_scorable(flights), model))
    )
    columns = ["flight_id", "probability", "predicted", "cancel_meeting", "ontime"]
    return write_parquet(label_ontime(scored_df).select(*columns), f"{output}/scores")


def compare_recommendations(
    df: DataFrame, key_col: str, model_paths: Mapping[str, str], output: str
) -> DataFrame:
    """Write one probability column per saved model, and flag disagreements in ``advice_differs``."""
    spark = df.sparkSession
    scores_df = filter_scorable(df).select(
        key_col,
        *(
            probability(load_model(spark, path)).alias(name)
            for name, path in model_paths.items()
        ),
    )
    min_prob = least(*model_paths)
    max_prob = greatest(*model_paths)
    models_disagree = (min_prob < CANCEL_THRESHOLD) & (max_prob >= CANCEL_THRESHOLD)
    return write_parquet(
        scores_df.withColumn("advice_differs", models_disagree), f"{output}/scores"
    )
