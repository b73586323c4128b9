"""Deterministic sampling, splitting and shuffling based on a hash of each row's key.

Unlike ``rand()``, a hash gives the same result regardless of row order, partitioning and task
retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from blocktime.domain import BATCH_SIZE
from blocktime.operators.frames import broadcast_if_small

SPLITS = ("train", "val", "test")

_COPIES_PER_CHUNK = 10_000


def keyed_hash(seed: int, *key_cols: Column | str) -> Column:
    """Return a 64-bit hash that depends only on the seed and the key."""
    return xxhash64(lit(seed), *key_cols)


def keyed_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key."""
    return shiftrightunsigned(keyed_hash(seed, *key_cols), 11) / float(1 << 53)


def keyed_shard(seed: int, num_shards: Column | int, *key_cols: Column | str) -> Column:
    """Return a zero-based shard index, independent of :func:`keyed_uniform` with the same seed."""
    return pmod(keyed_hash(seed, lit("shard"), *key_cols), lit(num_shards)).cast("int")


def sample_rows(
    df: DataFrame, key_cols: Sequence[str], fraction: float = 0.02, seed: int = 20
) -> DataFrame:
    """Sample rows by key, keeping each key with probability ``fraction``."""
    return df.filter(keyed_uniform(seed, *key_cols) < fraction)


def sample_training_flights(
    flights: DataFrame, traindays: DataFrame, fraction: float = 0.02, seed: int = 20
) -> DataFrame:
    """Sample flights on training days. Each duplicate of a calendar day is sampled independently."""
    calendar_entries_df = (
        traindays.filter("is_train_day")
        .groupBy("fl_date")
        .agg(count("*").alias("listings"))
        .select("fl_date", explode(sequence(lit(1), "listings")).alias("listing"))
    )
    joined_df = flights.join(broadcast_if_small(calendar_entries_df), "fl_date")
    return sample_rows(joined_df, ["flight_id", "listing"], fraction, seed).select(
        *flights.columns
    )


def assign_train_days(
    flights: DataFrame, seed: int = 42, train_fraction: float = 0.7
) -> DataFrame:
    """Return each flight date with ``is_train_day``, which depends only on the date and seed."""
    days_df = flights.select("fl_date").filter("fl_date IS NOT NULL").distinct()
    return days_df.withColumn(
        "is_train_day", keyed_uniform(seed, "fl_date") < train_fraction
    )


def with_content_key(df: DataFrame, output_col: str) -> DataFrame:
    """Add a surrogate key: a hash of the row's values and its index among identical rows.

    Duplicates are counted and then regenerated, so a heavily duplicated row is never sorted in one
    task. Chunks after the first are repartitioned across tasks before they are exploded.
    """
    chunk_start = col("_first")
    chunk_size = _COPIES_PER_CHUNK
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    overflow_starts = sequence(lit(chunk_size + 1), "_copies", lit(chunk_size))
    overflow_df = counts_df.filter(col("_copies") > chunk_size).withColumn(
        "_first", explode(overflow_starts)
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunks_df = counts_df.withColumn("_first", lit(1)).union(
        overflow_df.repartition(num_partitions, "_first")
    )
    copy_index = explode(
        sequence(chunk_start, least("_copies", chunk_start + chunk_size - 1))
    )
    content_key = xxhash64(to_json(struct(*df.columns)), "_copy")
    return chunks_df.withColumn("_copy", copy_index).select(
        *df.columns, content_key.alias(output_col)
    )


def split_train_val_test(
    df: DataFrame,
    key_col: str,
    seed: int = 42,
    held_out: float = 0.3,
    test_share: float = 0.33,
) -> DataFrame:
    """Add ``split``. Of the ``held_out`` fraction, ``test_share`` is test and the rest is val."""
    random_value = keyed_uniform(seed, key_col)
    split = when(random_value < held_out * test_share, "test").when(
        random_value < held_out, "val"
    )
    return df.withColumn("split", split.otherwise("train"))


def assign_shuffled_batches(
    df: DataFrame,
    key_col: str,
    epochs: int = 1,
    batch_size: int = BATCH_SIZE,
    shard_rows: int = 8192,
    seed: int = 42,
) -> DataFrame:
    """Repeat and shuffle the rows per ``epoch``, assigning each a ``shard``, ``batch`` and ``slot``.

    The number of shards grows with the data, so each window partition sorts about ``shard_rows``
    rows. The key must be unique.
    """
    num_shards = max(1, math.ceil(df.count() / shard_rows))
    shuffle_window = Window.partitionBy("shard", "epoch").orderBy(
        keyed_hash(seed, "epoch", key_col), key_col
    )
    return (
        df.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
        .withColumn("shard", keyed_shard(seed, num_shards, "epoch", key_col))
        .withColumn("_place", row_number().over(shuffle_window) - 1)
        .select(
            "epoch",
            *df.columns,
            "shard",
            floor(col("_place") / batch_size).alias("batch"),
            (col("_place") % batch_size).alias("slot"),
        )
    )
