"""Evaluation metrics for predictions and cancel decisions, each computed in a single pass.

Inputs have the true label in ``ontime`` and, unless stated otherwise, the predicted probability
of an on-time arrival in ``probability``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    try_divide,
    when,
)

from blocktime.domain import CANCEL_THRESHOLD
from blocktime.operators.frames import create_local_dataframe
from blocktime.operators.ordering import partition_by_range, add_running_aggregates

DECISION_METRICS_SCHEMA = {
    "total_cancel": "bigint",
    "correct_cancel": "double",
    "total_noncancel": "bigint",
    "correct_noncancel": "double",
}

# Probabilities are clipped this far from 0 and 1 to avoid log(0).
PROBABILITY_CLIP = 1e-7


def decision_metric_aggs(cancel: Column, weight: Column | int = 1) -> list[Column]:
    """Build the aggregates for cancel decision metrics, counting each row ``weight`` times.

    ``correct_cancel`` is the fraction of cancel decisions where the flight was late, and
    ``correct_noncancel`` the fraction of the rest where it was on time. Each is 0 if there are no
    such decisions.
    """

    def weighted_count(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, weight)), lit(0))

    aggs = []
    for decision, predicate, expected_label in (
        ("cancel", cancel, 0),
        ("noncancel", ~cancel, 1),
    ):
        total = weighted_count(predicate)
        correct = weighted_count(predicate & (col("ontime") == expected_label))
        aggs.append(total.alias(f"total_{decision}"))
        aggs.append((correct / greatest(total, lit(1))).alias(f"correct_{decision}"))
    return aggs


def evaluate_decisions(
    predictions: DataFrame, threshold: float = CANCEL_THRESHOLD, by: Sequence[str] = ()
) -> DataFrame:
    """Compute decision metrics for cancelling when ``probability`` is below ``threshold``."""
    return predictions.groupBy(*by).agg(
        *decision_metric_aggs(col("probability") < threshold)
    )


def evaluate_cancel_decisions(
    decisions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute decision metrics for ``cancel_meeting``, excluding rows where it is null."""
    cancel = col("cancel_meeting")
    return (
        decisions.filter(cancel.isNotNull())
        .groupBy(*by)
        .agg(*decision_metric_aggs(cancel))
    )


def sweep_thresholds(predictions: DataFrame) -> DataFrame:
    """Compute decision metrics for every ``threshold_pct`` from 1 to 99.

    Rows are pre-aggregated by label and by probability rounded down to a whole percent, so at
    most 202 rows are exploded across the thresholds.
    """
    probability = col("probability")
    # Compare against k / 100 directly so floating-point error cannot put a probability that
    # equals a threshold in the wrong bucket.
    nearest_pct = floor(probability * 100 + 0.5)
    floor_pct = nearest_pct - (probability < nearest_pct / 100).cast("int")
    counts = predictions.groupBy(floor_pct.alias("reached"), "ontime").count()
    # A zero-count row keeps every threshold in the result when the input is empty.
    placeholder_df = create_local_dataframe(
        predictions.sparkSession,
        [(0, 0, 0)],
        "reached bigint, ontime int, count bigint",
    )
    return (
        counts.unionByName(placeholder_df)
        .withColumn("threshold_pct", explode(sequence(lit(1), lit(99))))
        .groupBy("threshold_pct")
        .agg(*decision_metric_aggs(col("reached") < col("threshold_pct"), col("count")))
    )


def compute_probability_metrics(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, log ``loss``, ``accuracy`` and ``rmse`` in a single aggregation."""
    probability = col("probability")
    label = col("ontime")
    clipped = greatest(
        least(probability, lit(1 - PROBABILITY_CLIP)), lit(PROBABILITY_CLIP)
    )
    likelihood = when(label == 1, clipped).when(label == 0, 1 - clipped)
    return predictions.groupBy(*by).agg(
        count(probability + label).alias("row_count"),
        avg(when(probability.isNotNull(), -log(likelihood))).alias("loss"),
        avg(((probability > 0.5) == (label == 1)).cast("int")).alias("accuracy"),
        sqrt(avg((probability - label) * (probability - label))).alias("rmse"),
    )


def compute_calibration_bins(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the mean probability and observed on-time rate per non-empty probability bin."""
    bin_index = least(floor(col("probability") * bins), lit(bins - 1)).cast("int")
    with_probability = predictions.filter("probability IS NOT NULL")
    return with_probability.groupBy(bin_index.alias("bin")).agg(
        count("*").alias("flights"),
        avg("probability").alias("mean_probability"),
        avg("ontime").alias("frac_ontime"),
    )


def compute_roc_auc(predictions: DataFrame, score_col: str) -> DataFrame:
    """Compute the exact area under the ROC curve, along with ``ontime_rows`` and ``late_rows``.

    AUC is the fraction of (on-time, late) pairs that the score ranks correctly, with ties counted
    as half. A cumulative count of the late rows below each distinct score avoids a cross join.
    """
    counts = predictions.groupBy(score_col).agg(
        count_if(col("ontime") == 1).alias("ontime"),
        count_if(col("ontime") == 0).alias("late"),
    )
    cumulative = add_running_aggregates(
        partition_by_range(counts, [score_col]),
        [score_col],
        {"reached": ("sum", col("late"))},
    )
    concordant_pairs = F.sum(col("ontime") * (col("reached") - col("late") / 2))
    ontime_count, late_count = (
        coalesce(F.sum(name), lit(0)) for name in ("ontime", "late")
    )
    return cumulative.agg(
        ontime_count.alias("ontime_rows"),
        late_count.alias("late_rows"),
        try_divide(concordant_pairs, ontime_count.cast("double") * late_count).alias(
            "auc"
        ),
    )
