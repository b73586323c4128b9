"""Analyses of training logs, which have one row per run and epoch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from blocktime.domain import HISTORY_METRICS, EARLY_STOPPING_PATIENCE
from blocktime.functions.parsing import finite_or_null
from blocktime.operators.ordering import partition_by_range, add_running_aggregates


def collect_metric_histories(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per run, with ``epochs`` and an array per metric, sorted by epoch.

    Rows are deduplicated by run and epoch. NaN and infinite values, which JSON cannot represent,
    are replaced with null so the arrays stay aligned.
    """
    metrics = [finite_or_null(col(name)).alias(name) for name in HISTORY_METRICS]
    return (
        history.dropDuplicates([*by, "epoch"])
        .groupBy(*by)
        .agg(sort_array(collect_list(struct("epoch", *metrics))).alias("log"))
        .select(
            *by,
            col("log.epoch").alias("epochs"),
            *(f"log.{name}" for name in HISTORY_METRICS),
        )
    )


def find_early_stop_epochs(
    history: DataFrame, patience: int = EARLY_STOPPING_PATIENCE, run_col: str = "run_id"
) -> DataFrame:
    """Find where each run would stop after ``patience`` epochs with no ``val_loss`` improvement.

    Epochs without a validation loss are skipped; NaN and equal losses are not improvements.
    Returns ``stopped``, ``last_epoch``, the ``best_epoch`` and ``best_val_loss`` up to that epoch,
    and ``epochs_saved``, the number of logged epochs after the stop.
    """
    loss = finite_or_null(col("val_loss"))
    # The minimum (loss, epoch) struct identifies the first epoch that reached the lowest loss.
    candidate = when(loss.isNotNull(), struct(loss.alias("loss"), "epoch"))
    epochs_df = partition_by_range(
        history.select(run_col, "epoch", "val_loss").distinct(), ["epoch"], by=[run_col]
    )
    running_df = add_running_aggregates(
        epochs_df, ["epoch"], {"best": ("min", candidate), "logged": ("sum", lit(1))}
    )
    # Spark applies the window group limit before the shuffle, so a long plateau causes no skew.
    plateau_window = Window.partitionBy(run_col, "best.epoch").orderBy("epoch")
    remaining_epochs = (col("logged_overall") - col("logged")).alias("remaining")
    stops_df = (
        running_df.filter("val_loss IS NOT NULL AND NOT (epoch <=> best.epoch)")
        .withColumn("waited", row_number().over(plateau_window))
        .filter(col("waited") == patience)
        .groupBy(run_col)
        .agg(min_by(struct("epoch", "best", remaining_epochs), "epoch").alias("stop"))
    )
    runs_df = epochs_df.groupBy(run_col).agg(
        F.max("epoch").alias("final_epoch"), F.min(candidate).alias("best")
    )
    is_stopped = col("stop").isNotNull()
    best = when(is_stopped, col("stop.best")).otherwise(col("best"))
    return runs_df.join(stops_df, run_col, "left").select(
        run_col,
        is_stopped.alias("stopped"),
        coalesce("stop.epoch", "final_epoch").alias("last_epoch"),
        best["epoch"].alias("best_epoch"),
        best["loss"].alias("best_val_loss"),
        coalesce("stop.remaining", lit(0)).alias("epochs_saved"),
    )
