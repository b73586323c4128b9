"""Skew-resistant row numbering, running aggregates and latest-row selection.

A plain window function sorts an entire group in one task. Here each group is first
range-partitioned into consecutive blocks. Tasks process blocks independently, and only one summary
row per block is combined across blocks.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from blocktime.functions.literals import array_literal
from blocktime.session import checkpoint

_GROUP_COL = "_group"
_BLOCK_COL = "_block"
_SORT_KEY_COL = "_key"

# The low 33 bits of monotonically_increasing_id() hold the row index within the partition.
_IDS_PER_PARTITION = 1 << 33

# A task can sort this many rows of a few hundred bytes each in memory, without spilling.
ROWS_PER_RANGE = 400_000

# Sampling this many keys per range keeps range sizes within about 10% of each other.
_SAMPLES_PER_RANGE = 200

# Fraction of keys sampled during the counting pass. Only small ranges need a larger fraction.
_SAMPLE_FRACTION = 0.01


def _null_safe_add(earlier: Column, own: Column) -> Column:
    return coalesce(earlier + own, earlier, own)


# Maps each aggregate type to (aggregate function, function that merges two partial results).
_AGGREGATES = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def partition_by_range(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition groups into blocks of at most one partition, for any value distribution.

    Spark resamples range boundaries on every action, so the result is checkpointed to keep the
    blocks stable for downstream steps.
    """
    partitioned_df = df.repartitionByRange(*by, *order_by)
    # A struct makes the join key null-safe: unlike plain columns, null fields compare as equal.
    group_key = struct(*by) if by else lit(0)
    return checkpoint(
        partitioned_df.withColumns(
            {_GROUP_COL: group_key, _BLOCK_COL: spark_partition_id()}
        )
    )


def add_running_aggregates(
    partitioned_df: DataFrame,
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    """Add running aggregates to the output of :func:`partition_by_range`.

    ``aggregates`` maps a new column name to ``("sum" | "min" | "max", value)``. That column covers
    the group up to and including the current row, and ``<name>_overall`` covers the whole group.
    """
    group_window = Window.partitionBy(_GROUP_COL).orderBy(_BLOCK_COL)
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_window = Window.partitionBy(_GROUP_COL, _BLOCK_COL).orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    block_aggs = []
    cross_block_aggs = []
    running_cols = {}
    for name, (agg_type, value) in aggregates.items():
        agg_fn, merge_fn = _AGGREGATES[agg_type]
        block_aggs.append(agg_fn(value).alias(name))
        cross_block_aggs.append(agg_fn(name).over(preceding_blocks).alias(name))
        cross_block_aggs.append(agg_fn(name).over(all_blocks).alias(f"{name}_overall"))
        running_cols[name] = merge_fn(col(name), agg_fn(value).over(running_window))

    summary_df = (
        partitioned_df.groupBy(_GROUP_COL, _BLOCK_COL)
        .agg(*block_aggs)
        .select(_GROUP_COL, _BLOCK_COL, *cross_block_aggs)
    )
    # Use a sort-merge join: both sides grow with the data, and the window reuses its shuffle.
    joined_df = partitioned_df.join(summary_df.hint("merge"), [_GROUP_COL, _BLOCK_COL])
    return joined_df.withColumns(running_cols).drop(_GROUP_COL, _BLOCK_COL)


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    range_rows: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Sort rows in ascending order, nulls first, and add consecutive row numbers starting at 1.

    Each task sorts one range of up to about ``range_rows`` rows, regardless of the input size.
    Range boundaries and sizes are derived from the sort keys alone, so full rows are computed
    once, shuffled once and never persisted. The sort keys must be deterministic.
    Output partitions are globally ordered, so files written from the result are ordered too.
    """
    spark = df.sparkSession
    range_id = col(_BLOCK_COL)
    keyed_df = df.withColumn(_SORT_KEY_COL, struct(*order_by))
    keys_df = keyed_df.select(_SORT_KEY_COL)
    observation = Observation()
    sample_df = checkpoint(
        keys_df.observe(observation, count("*").alias("n")).sample(
            _SAMPLE_FRACTION, seed=0
        )
    )
    row_count = max(observation.get["n"], 1)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_ranges = min(shuffle_partitions, 2 * spark.sparkContext.defaultParallelism)
    num_ranges = max(min_ranges, math.ceil(row_count / range_rows))
    required_fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / row_count)
    if required_fraction > _SAMPLE_FRACTION:
        sample_df = checkpoint(keys_df.sample(required_fraction, seed=0))

    # The sample only determines the boundaries. Row numbers come from exact per-range counts.
    assigned_df = _assign_range_ids(keyed_df, sample_df, num_ranges).drop(_SORT_KEY_COL)
    range_sizes = dict(assigned_df.groupBy(_BLOCK_COL).count().collect())
    range_starts = list(
        accumulate(
            (range_sizes.get(index, 0) for index in range(num_ranges - 1)), initial=1
        )
    )

    sorted_df = assigned_df.repartitionById(num_ranges, range_id).sortWithinPartitions(
        *order_by
    )
    range_start = get(array_literal(range_starts, "bigint"), range_id)
    row_number = range_start + monotonically_increasing_id() % _IDS_PER_PARTITION
    return sorted_df.withColumn(output_col, row_number).drop(_BLOCK_COL)


def _assign_range_ids(
    keyed_df: DataFrame, sample_df: DataFrame, num_ranges: int
) -> DataFrame:
    """Assign each row a range index, using boundaries that split the sampled keys evenly."""
    partitioned_sample = sample_df.repartitionByRange(
        num_ranges, _SORT_KEY_COL
    ).withColumn(_BLOCK_COL, spark_partition_id())
    # Equal keys fall in the same range, so each range's minimum key is an exact lower bound.
    lower_bounds = partitioned_sample.groupBy(_BLOCK_COL).agg(
        F.min(_SORT_KEY_COL).alias("first")
    )
    lower_bounds = checkpoint(lower_bounds.agg(sort_array(collect_list("first"))))

    # Binary search for the last range whose lower bound is at or before the key.
    assigned_df = keyed_df.withColumn(_BLOCK_COL, lit(0))
    range_id = col(_BLOCK_COL)
    for bit in reversed(range((num_ranges - 1).bit_length())):
        candidate_id = range_id + (1 << bit)
        meets_lower_bound = get(lower_bounds.scalar(), candidate_id) <= col(
            _SORT_KEY_COL
        )
        assigned_df = assigned_df.withColumn(
            _BLOCK_COL, when(meets_lower_bound, candidate_id).otherwise(range_id)
        )
    return assigned_df


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], reverse: bool = False
) -> DataFrame:
    """Return the last row per key in ``order_by`` order, or the first if ``reverse`` is set.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    agg_fn = min_by if reverse else max_by
    latest_df = df.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def get_closest_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    target: float,
    tiebreak_col: str,
) -> DataFrame:
    """Return the row per group whose value is closest to ``target``, with the distance as ``score``.

    Ties go to the lowest ``tiebreak_col``. Spark also applies the window group limit before the
    shuffle.
    """
    distance_window = Window.partitionBy(*group_cols).orderBy(
        asc_nulls_last("score"), tiebreak_col
    )
    return (
        df.withColumn("score", F.abs(col(value_col) - target))
        .withColumn("_rank", F.row_number().over(distance_window))
        .filter("_rank = 1")
        .drop("_rank")
    )
