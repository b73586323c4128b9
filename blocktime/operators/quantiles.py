"""Approximate (sketch-based) and exact quantiles. Neither interpolates between values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from blocktime.operators.ordering import partition_by_range, add_running_aggregates

# Lower edges of the five quintiles, as percentiles.
QUINTILE_PERCENTILES = (0, 20, 40, 60, 80)

# Maximum rank error of an approximate quantile, as a fraction of the row count.
DEFAULT_RELATIVE_ERROR = 0.02

# Sketches are this many times more accurate than requested, to allow for error from merging them.
_SKETCH_ACCURACY_FACTOR = 10


def approx_quantiles(
    value: Column, percentiles: Sequence[int], rel_err: float = DEFAULT_RELATIVE_ERROR
) -> list[Column]:
    """Return one aggregate per percentile from a shared sketch. Percentile 0 is the exact minimum."""
    accuracy = math.ceil(_SKETCH_ACCURACY_FACTOR / rel_err)
    estimates = percentile_approx(value, [pct / 100 for pct in percentiles], accuracy)
    return [
        estimates[index] if pct else F.min(value)
        for index, pct in enumerate(percentiles)
    ]


def exact_quantiles(
    value: Column, cumulative_count_col: str, percentiles: Sequence[int]
) -> list[Column]:
    """Return one aggregate per percentile: the smallest value with that share of rows at or below it.

    ``cumulative_count_col`` is a running count in value order, from
    :func:`~blocktime.operators.ordering.add_running_aggregates`. Spark's built-in exact percentile
    would collect all distinct values of a group in one task.
    """
    scaled_count = col(cumulative_count_col) * 100
    total = col(f"{cumulative_count_col}_overall")
    return [F.min(when(scaled_count >= total * pct, value)) for pct in percentiles]


def compute_quantile_edges(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = QUINTILE_PERCENTILES,
    rel_err: float = DEFAULT_RELATIVE_ERROR,
) -> DataFrame:
    """Compute one row per column and percentile in one pass. A ``rel_err`` of 0 gives exact edges.

    Returns ``column_name``, ``pct``, ``value_count`` and ``edge``, which is null if the column has
    no non-null values.
    """
    if rel_err:
        summaries = {
            name: (F.count(name), approx_quantiles(col(name), percentiles, rel_err))
            for name in columns
        }
    else:
        df = _cumulative_value_counts(df, columns)
        summaries = {}
        for name in columns:
            is_current_column = col("column_name") == name
            summaries[name] = (
                coalesce(F.sum(when(is_current_column, col("count"))), lit(0)),
                exact_quantiles(
                    when(is_current_column, col("value")), "reached", percentiles
                ),
            )
    edges = [
        struct(
            lit(name).alias("column_name"),
            lit(pct).alias("pct"),
            count.alias("value_count"),
            edge.cast("double").alias("edge"),
        )
        for name, (count, quantiles) in summaries.items()
        for pct, edge in zip(percentiles, quantiles)
    ]
    return df.agg(array(*edges).alias("edges")).select(inline("edges"))


def _cumulative_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
    )
    partitioned_df = partition_by_range(counts_df, ["value"], by=["column_name"])
    return add_running_aggregates(
        partitioned_df, ["value"], {"reached": ("sum", col("count"))}
    )


def compute_quantiles_by_group(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int] = QUINTILE_PERCENTILES[1:],
    rel_err: float = DEFAULT_RELATIVE_ERROR,
) -> DataFrame:
    """Return the value count (``flights``) and ``p<percentile>`` columns for each non-null group.

    Sketches are shuffled instead of rows, so a hub airport costs no more to merge than a small one.
    """
    quantiles = approx_quantiles(col(value_col), percentiles, rel_err)
    return (
        df.filter(col(group_col).isNotNull() & col(value_col).isNotNull())
        .groupBy(group_col)
        .agg(
            F.count("*").alias("flights"),
            *(
                quantile.alias(f"p{pct}")
                for pct, quantile in zip(percentiles, quantiles)
            ),
        )
    )
