"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is its target volume divided by its actual volume, both in bytes of text.
Each document's number of copies is drawn from the Poisson distribution with that mean, by
evaluating the inverse CDF at a hash of the document. Sampling needs no coordination and is
deterministic across task retries and clusters.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from blocktime.llm.arrays import find_run_starts
from blocktime.llm.corpus import MAX_BROADCAST_BYTES, unique_column_name, text_or_empty
from blocktime.operators.frames import broadcast_if_small, create_local_dataframe
from blocktime.session import checkpoint


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``volume``, target ``share`` of the mix and sampling ``rate`` of each ``source``.

    The mix has ``epochs`` times the volume of the corpus. Shares are proportional to ``weights`` if
    given, with zero for unlisted sources, and otherwise to ``volume ** (1 / temperature)``. Null is
    treated as a separate source. If a source is missing or has no text, its share is redistributed
    among the others.
    """
    numeric_args = [epochs, temperature, *(weights or {}).values()]
    if temperature == 0 or not all(0 <= value < math.inf for value in numeric_args):
        raise ValueError(
            "weights and epochs must be finite and not negative, temperature positive"
        )
    volume = col("volume")
    source_stats = docs.groupBy("source").agg(
        F.sum(octet_length(text_or_empty())).alias("volume")
    )
    if weights is None:
        source_stats = source_stats.withColumn("weight", volume ** (1 / temperature))
    else:
        weights_df = create_local_dataframe(
            docs.sparkSession, weights.items(), "name string, weight double"
        )
        source_stats = source_stats.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        )
    weight = coalesce(when(volume > 0, col("weight")), lit(0.0))
    source_stats = checkpoint(
        source_stats.select("source", "volume", weight.alias("weight"))
    )

    # Decimal sums are order-independent, so the rates do not depend on the partitioning.
    total_volume, total_weight = source_stats.agg(
        F.sum("volume"), F.sum(col("weight").cast("decimal(38, 18)")).cast("double")
    ).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * epochs * (total_volume or 0) / greatest(volume, lit(1))
    return source_stats.select(
        "source", "volume", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = True
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle all copies globally.

    ``rates`` has one ``rate`` per ``source``; sources missing from it are dropped. Each copy keeps
    its document's columns. If ``numbered``, it also gets a zero-based ``copy`` index and the
    ``shuffle_key`` in [0, 1) that the result is sorted by, overwriting columns with those names.
    Nulls are hashed like any other value, and rows with the same ID and text get the same draw.
    """
    copy_col, key_col = (
        name if numbered else unique_column_name(docs, name)
        for name in ("copy", "shuffle_key")
    )
    source_col, rate_col, hash_col = (
        unique_column_name(docs, name) for name in ("name", "rate", "identity")
    )
    lookup = rates.select(
        col("source").alias(source_col), col("rate").cast("double").alias(rate_col)
    )
    docs_with_rates = docs.join(
        broadcast_if_small(lookup, MAX_BROADCAST_BYTES),
        col("source").eqNullSafe(col(source_col)),
    ).withColumn(
        hash_col, xxhash64(lit(seed), col("doc_id").cast("long"), text_or_empty())
    )
    num_copies = arrow_udf(_poisson_counts, "int")(
        _hash_to_unit_interval(col(hash_col)), rate_col
    )
    copy_indices = transform(
        array_repeat(lit(True), num_copies), lambda _, index: index
    )
    copies = (
        docs_with_rates.withColumn(copy_col, explode(copy_indices))
        .withColumn(key_col, _hash_to_unit_interval(xxhash64(hash_col, copy_col)))
        .drop(source_col, rate_col, hash_col)
    )
    # Keys are uniform, so equal-width ranges balance partitions without a global sort's sampling pass.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = copies.repartitionById(
        num_partitions, (col(key_col) * num_partitions).cast("int")
    )
    shuffled = partitioned.sortWithinPartitions(key_col)
    return shuffled if numbered else shuffled.drop(copy_col, key_col)


def poisson_quantiles(chances: np.ndarray, mean: float) -> np.ndarray:
    """For each probability in ``chances``, return the smallest count whose Poisson CDF exceeds it."""
    if mean <= 0:
        return np.zeros(len(chances), int)
    # The probability mass outside this range is negligible at double precision.
    half_width = 10 * math.sqrt(mean) + 30
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
    log_mass = np.concatenate(([0], np.cumsum(math.log(mean) - np.log(counts[1:]))))
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], chances, side="right")]


def _poisson_counts(chances: pa.Array, means: pa.Array) -> pa.Array:
    chances = chances.to_numpy()
    means = means.fill_null(0).to_numpy()
    counts = np.zeros(len(means), np.int32)
    sort_order = np.argsort(means)
    for indices in np.split(sort_order, find_run_starts(means[sort_order]))[1:]:
        counts[indices] = poisson_quantiles(chances[indices], means[indices[0]])
    return pa.array(counts)


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / float(2**53)
