"""Model scoring for batch and streaming DataFrames.

Single-layer models become column expressions and run in generated JVM code. Deeper models run in
an Arrow UDF, with their few thousand weights serialised in the task closure.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    exp,
    explode,
    get,
    lit,
    when,
)

from blocktime.domain import CANCEL_THRESHOLD, REJECT_REASON
from blocktime.functions.literals import array_literal
from blocktime.models import backprop
from blocktime.models.model import Model
from blocktime.operators.evaluation import compute_probability_metrics
from blocktime.operators.frames import create_local_dataframe


def linear_score(model: Model) -> Column:
    """Return a single-layer model's on-time log-odds, computed from the raw input columns."""
    if len(model.layers) != 1:
        raise ValueError(f"a {model.kind} model has no linear score")
    ((kernel, bias),) = model.layers
    score, weights = lit(bias.item()), kernel[:, 0]
    for category, table in zip(model.categories, model.vectors):
        category_weights, weights = np.split(weights, [table.shape[1]])
        slot_scores = array_literal(
            [0.0, *(table @ category_weights).tolist()], "double"
        )
        score += get(slot_scores, category.slot() + 1)
    for name, weight in zip(model.numbers, weights.tolist()):
        score += col(name) * weight
    return score


def predict_network(model: Model) -> Column:
    """Run any model's forward pass in an Arrow UDF. Categories are encoded in the JVM first."""

    @arrow_udf("double")
    def predict_udf(*columns: pa.Array) -> pa.Array:
        inputs = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        slots, numeric_values = np.split(inputs, [len(model.categories)], axis=1)
        predictions = backprop.predict(model, slots.astype(int), numeric_values)
        return pa.array(predictions, mask=np.isnan(predictions))

    return predict_udf(
        *(category.slot() for category in model.categories), *model.numbers
    )


def probability(model: Model) -> Column:
    """Return the on-time probability from the raw inputs, or null if a numeric feature is null."""
    if len(model.layers) == 1:
        return 1 / (1 + exp(-linear_score(model)))
    return predict_network(model)


def predict_probability(rows: DataFrame, model: Model) -> DataFrame:
    """Add a ``probability`` column, using a model of any kind."""
    return rows.withColumn("probability", probability(model))


def predict_label(scored_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``predicted``: 1 if the probability is strictly above the threshold, else 0."""
    return scored_df.withColumn(
        "predicted", (col("probability") > threshold).cast("int")
    )


def add_cancel_decision(
    scored_df: DataFrame, threshold: float = CANCEL_THRESHOLD
) -> DataFrame:
    """Add ``cancel_meeting``: whether the probability is below the threshold."""
    return scored_df.withColumn("cancel_meeting", col("probability") < threshold)


def score_requests(validated_df: DataFrame, model: Model) -> DataFrame:
    """Score validated requests. Invalid ones get their error in ``reject_reason`` instead."""
    reject_reason = when(col("status") != "ok", concat_ws(":", "status", "bad_field"))
    scored_df = add_cancel_decision(predict_probability(validated_df, model))
    return scored_df.withColumn(REJECT_REASON, reject_reason).drop(
        "status", "bad_field"
    )


def predict_with_models(
    rows: DataFrame,
    models: Mapping[str, Model],
    keep_cols: Sequence[str],
    model_col: str = "model_name",
) -> DataFrame:
    """Return one row per input row and model, using one scan and one transfer to Python."""
    scored_df = rows.select(
        *keep_cols, *(probability(model).alias(key) for key, model in models.items())
    )
    return scored_df.unpivot(
        list(keep_cols), [f"`{key}`" for key in models], model_col, "probability"
    )


def evaluate_models(labelled: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return one row of probability metrics per ``model_name``, even if the input is empty."""
    metrics_df = compute_probability_metrics(
        predict_with_models(labelled, models, ["ontime"]), ["model_name"]
    )
    names_df = create_local_dataframe(
        labelled.sparkSession, zip(models), "model_name string"
    )
    return names_df.join(metrics_df, "model_name", "left").fillna({"row_count": 0})


def compute_learning_curves(
    labelled: DataFrame, models: Mapping[int, Model]
) -> DataFrame:
    """Return per-epoch metrics for the ``train`` split and, prefixed ``val_``, the other splits."""
    models_by_name = {str(epoch): model for epoch, model in models.items()}
    flagged_df = labelled.withColumn("held_out", col("split") != "train")
    scored_df = predict_with_models(
        flagged_df, models_by_name, ["held_out", "ontime"], "epoch"
    )
    held_out = col("held_out")
    metric_names = ("loss", "accuracy", "rmse")
    curves_df = (
        compute_probability_metrics(scored_df, ["epoch", "held_out"])
        .groupBy(col("epoch").cast("int").alias("epoch"))
        .agg(
            *(F.max(when(~held_out, col(name))).alias(name) for name in metric_names),
            *(
                F.max(when(held_out, col(name))).alias(f"val_{name}")
                for name in metric_names
            ),
        )
    )
    epochs_df = create_local_dataframe(labelled.sparkSession, zip(models), "epoch int")
    return epochs_df.join(curves_df, "epoch", "left")


def compute_response_curve(
    rows: DataFrame,
    model: Model,
    feature: str,
    grid: Sequence[int],
    fixed_values: Mapping[str, float],
) -> DataFrame:
    """Compute the predicted probability as ``feature`` varies over a grid of values.

    ``probability`` holds the other features at ``fixed_values``. ``mean_probability`` averages over
    their observed values (partial dependence). Duplicates are aggregated before exploding the grid.
    """
    scenario_df = create_local_dataframe(
        rows.sparkSession,
        [fixed_values.values()],
        ", ".join(f"{name} double" for name in fixed_values),
    )
    counts_df = rows.select(*fixed_values).dropna().groupBy(*fixed_values).count()
    count, prob = col("count"), col("probability")
    return (
        counts_df.unionByName(scenario_df, allowMissingColumns=True)
        .withColumn(feature, explode(array_literal(list(grid), "int")))
        .transform(predict_probability, model)
        .groupBy(feature)
        .agg(
            F.max(when(count.isNull(), prob)).alias("probability"),
            (F.sum(prob * count) / F.sum(count)).alias("mean_probability"),
        )
    )
