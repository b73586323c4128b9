"""Flight filters, on-time labels and train/test splits for analyses and models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from blocktime.domain import NUMERIC_FEATURES, ONTIME_MINUTES
from blocktime.operators.frames import broadcast_if_small

# Exclusive lower and upper bounds that remove outliers from exploratory plots.
EXPLORATION_BOUNDS = {"distance": (None, 2000), "dep_delay": (-20, 30)}


def filter_open_ranges(
    df: DataFrame,
    bounds: Mapping[str, tuple[float | None, float | None]] = EXPLORATION_BOUNDS,
) -> DataFrame:
    """Keep rows strictly inside each column's ``(low, high)``. None leaves that end unbounded."""
    for name, (low, high) in bounds.items():
        if low is not None:
            df = df.filter(col(name) > low)
        if high is not None:
            df = df.filter(col(name) < high)
    return df


def filter_departed(flights: DataFrame) -> DataFrame:
    """Keep flights with a non-null departure delay."""
    return flights.filter("dep_delay IS NOT NULL")


def filter_completed(flights: DataFrame) -> DataFrame:
    """Keep flights known to be neither cancelled nor diverted."""
    return flights.filter("cancelled = 0 AND diverted = 0")


def filter_scorable(df: DataFrame) -> DataFrame:
    """Keep rows with no null numeric features. Unlike ``dropna``, this filter is pushed down."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_FEATURES))


def filter_trainable(df: DataFrame) -> DataFrame:
    """Keep rows with a valid label and no null numeric features."""
    return filter_scorable(df).filter("ontime IN (0, 1)")


def label_ontime(
    flights: DataFrame, threshold_minutes: float = ONTIME_MINUTES
) -> DataFrame:
    """Add ``ontime``: 1 if the arrival delay is below the threshold. Null delays count as late."""
    return flights.withColumn(
        "ontime", when(col("arr_delay") < threshold_minutes, 1).otherwise(0)
    )


def split_by_day(
    flights: DataFrame, traindays: DataFrame, train: bool | None = None
) -> DataFrame:
    """Join flights to the calendar and add ``split``, which is ``train`` or ``test``.

    Set ``train`` to keep only one split. Flights whose date is missing from the calendar or has a
    null flag are dropped, and duplicate calendar dates produce duplicate flights.
    """
    is_train_day = col("is_train_day")
    days_df = traindays.filter(
        is_train_day.isNotNull() if train is None else is_train_day == train
    ).select("fl_date", when(is_train_day, "train").otherwise("test").alias("split"))
    return flights.join(broadcast_if_small(days_df), "fl_date").select(
        *flights.columns, "split"
    )


def count_calendar_matches(flights: DataFrame, traindays: DataFrame) -> DataFrame:
    """Add ``train_matches`` and ``test_matches``: the number of calendar rows each flight matches."""
    is_train_day = col("is_train_day")
    match_counts_df = traindays.groupBy("fl_date").agg(
        count_if(is_train_day).alias("train_matches"),
        count_if(~is_train_day).alias("test_matches"),
    )
    count_cols = match_counts_df.columns[1:]
    joined_df = flights.join(
        broadcast_if_small(match_counts_df), "fl_date", "left"
    ).fillna(0, count_cols)
    return joined_df.select(*flights.columns, *count_cols)


def get_training_flights(flights: DataFrame, traindays: DataFrame) -> DataFrame:
    """Return labelled flights that departed on a training day, even if they never arrived."""
    return label_ontime(split_by_day(filter_departed(flights), traindays, train=True))


def get_model_flights(flights: DataFrame) -> DataFrame:
    """Return labelled, completed flights with non-null numeric features and arrival delay."""
    return label_ontime(
        filter_scorable(filter_completed(flights)).filter("arr_delay IS NOT NULL")
    )


def count_ontime(flights: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Count all flights, departed flights, and departed flights that arrived on time."""
    has_departed = col("dep_delay").isNotNull()
    return (
        label_ontime(flights)
        .groupBy(*by)
        .agg(
            count("*").alias("flights"),
            count_if(has_departed).alias("departed"),
            count_if(has_departed & (col("ontime") == 1)).alias("ontime"),
        )
    )


def count_ontime_by_split(flights: DataFrame, traindays: DataFrame) -> DataFrame:
    """Return :func:`count_ontime` totals for ``train``, ``test`` and ``neither``, even if empty.

    Flights are pre-aggregated to one row per day before the join with the calendar.
    """
    daily_counts_df = count_ontime(flights, by=("fl_date",)).join(
        traindays.filter("is_train_day IS NOT NULL"), "fl_date", "left"
    )
    totals = []
    for split, flag in {"train": True, "test": False, "neither": None}.items():
        is_in_split = col("is_train_day").eqNullSafe(flag)
        counts = [
            coalesce(F.sum(when(is_in_split, col(name))), lit(0)).alias(name)
            for name in ("flights", "departed", "ontime")
        ]
        totals.append(struct(lit(split).alias("split"), *counts))
    return (
        daily_counts_df.agg(array(*totals).alias("totals"))
        .select(inline("totals"))
        .withColumn("frac_ontime", try_divide("ontime", "departed"))
    )


def audit_calendar(flights: DataFrame, traindays: DataFrame) -> DataFrame:
    """Return flight dates that do not match exactly one train or test row in the calendar.

    The ``problem`` is ``in_both_sets``, which leaks test flights into training, ``repeated`` or
    ``in_neither_set``.
    """
    dated_flights = flights.filter("fl_date IS NOT NULL")
    daily_counts_df = dated_flights.groupBy("fl_date").agg(count("*").alias("flights"))
    train_matches = col("train_matches")
    test_matches = col("test_matches")
    problem = (
        when((train_matches > 0) & (test_matches > 0), "in_both_sets")
        .when(train_matches + test_matches > 1, "repeated")
        .otherwise("in_neither_set")
    )
    match_counts_df = count_calendar_matches(daily_counts_df, traindays)
    return match_counts_df.filter(train_matches + test_matches != 1).withColumn(
        "problem", problem
    )
