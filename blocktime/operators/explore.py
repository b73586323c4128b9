"""Exploratory analysis of flights: previews, summary statistics and density plot data."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    floor,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from blocktime.operators.frames import create_local_dataframe
from blocktime.operators.ordering import add_row_numbers

# Margin by which a centre on the primary hexagon lattice must be closer, so that ties do not
# depend on floating-point rounding.
_HEX_TIE_TOLERANCE = 1e-9


def preview(df: DataFrame, n: int = 5, key: str | None = None) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` ordered by ``key`` for repeatable output."""
    return (df if key is None else df.orderBy(key)).limit(n)


def rank_by_departure_delay(
    flights: DataFrame, k: int | None = 5, key: str = "flight_id"
) -> DataFrame:
    """Return the top ``k`` flights by departure delay (all if None), ranked in ``place``."""
    order_by = [isnull("dep_delay"), -col("dep_delay"), key]
    if k is None:
        return add_row_numbers(flights, order_by, "place").select(
            "place", *flights.columns
        )
    # A top-k result is a single sorted partition, so the generated IDs are consecutive from 0.
    rank = (monotonically_increasing_id() + 1).cast("int")
    return flights.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min and max as numbers, in one pass."""
    summaries = []
    for name in columns:
        value = col(name).cast("double")
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                count(value).alias("value_count"),
                avg(value).alias("mean"),
                stddev_samp(value).alias("stddev"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )
        )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def correlate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    The result is null if either column is constant in those rows, where Spark's ``corr`` can raise.
    """
    summaries = []
    for col_a, col_b in combinations(columns, 2):
        both_not_null = col(col_a).isNotNull() & col(col_b).isNotNull()
        x = when(both_not_null, col(col_a))
        y = when(both_not_null, col(col_b))
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        summaries.append(
            struct(
                lit(col_a).alias("column_a"),
                lit(col_b).alias("column_b"),
                count(x).alias("pairs"),
                when(has_variance, correlation).alias("correlation"),
            )
        )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def _get_column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[float, float] | None]:
    """Return ``(min, max - min)`` for each column, or None if it has no non-null values."""
    values = [col(name).cast("double") for name in columns]
    ranges = df.agg(*(array(F.min(value), F.max(value)) for value in values)).first()
    return [None if low is None else (low, high - low) for low, high in ranges]


def _min_max_scale(name: str, low: float, width: float, steps: int) -> Column:
    """Scale a column linearly so its minimum maps to 0 and its maximum to ``steps``."""
    return steps * (col(name) - low) / (width or 1.0)


def compute_hexbin_density(
    df: DataFrame, x: str, y: str, gridsize: int = 20
) -> DataFrame:
    """Count rows per hexagonal bin, on a grid ``gridsize`` hexagons wide that spans the data.

    Bin centres lie on two rectangular lattices offset by half a step. ``hex_x`` and ``hex_y``
    give the centre in half steps, and ``center_x`` and ``center_y`` in the input columns' units.
    """
    points = df.filter(col(x).isNotNull() & col(y).isNotNull())
    (x_low, x_width), (y_low, y_width) = (
        extent or (0.0, 0.0) for extent in _get_column_ranges(points, [x, y])
    )
    x_steps = gridsize
    y_steps = max(1, int(gridsize / math.sqrt(3)))

    def nearest_centres(name: str, steps: int) -> tuple[Column, Column]:
        return floor(col(name) + 0.5), least(floor(name), lit(steps - 1)) + 0.5

    def squared_distance(centre_u: Column, centre_v: Column) -> Column:
        du = col("u") - centre_u
        dv = col("v") - centre_v
        return du * du + 3 * dv * dv

    (primary_u, offset_u), (primary_v, offset_v) = nearest_centres(
        "u", x_steps
    ), nearest_centres("v", y_steps)
    is_primary = (
        squared_distance(primary_u, primary_v)
        < squared_distance(offset_u, offset_v) - _HEX_TIE_TOLERANCE
    )
    return (
        points.select(
            _min_max_scale(x, x_low, x_width, x_steps).alias("u"),
            _min_max_scale(y, y_low, y_width, y_steps).alias("v"),
        )
        .withColumn("on_node", is_primary)
        .groupBy(
            (2 * when(col("on_node"), primary_u).otherwise(offset_u))
            .cast("int")
            .alias("hex_x"),
            (2 * when(col("on_node"), primary_v).otherwise(offset_v))
            .cast("int")
            .alias("hex_y"),
        )
        .agg(count("*").alias("flights"))
        .select(
            "hex_x",
            "hex_y",
            (x_low + col("hex_x") / 2 * x_width / x_steps).alias("center_x"),
            (y_low + col("hex_y") / 2 * y_width / y_steps).alias("center_y"),
            "flights",
        )
    )


def compute_marginal_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins."""
    binned_cols, bin_rows = [], []
    for name, extent in zip(columns, _get_column_ranges(df, columns)):
        low, width = extent or (0.0, 0.0)
        bin_index = floor(_min_max_scale(name, low, width, bins)).cast("int")
        binned_cols.append(
            when(bin_index >= bins, bins - 1).otherwise(bin_index).alias(name)
        )
        if extent is not None:
            edges = [low + width * index / bins for index in range(bins + 1)]
            bin_rows += [
                (name, index, *edges[index : index + 2]) for index in range(bins)
            ]
    counts = (
        df.select(*binned_cols)
        .unpivot([], list(columns), "column_name", "bin")
        .groupBy("column_name", "bin")
        .agg(count("*").alias("flights"))
    )
    schema = "column_name string, bin int, bin_low double, bin_high double"
    return (
        create_local_dataframe(df.sparkSession, bin_rows, schema)
        .join(counts, ["column_name", "bin"], "left")
        .fillna({"flights": 0})
    )
