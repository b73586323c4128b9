"""Partition training data into evenly sized shards, grouped into rounds, and aggregate per round.

Shard assignment, row order within a shard and summation order depend only on the data. Results are
therefore bit-for-bit reproducible across task retries, clusters and restarts.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count_if,
    expr,
    stddev_pop,
    when,
)

from blocktime import storage
from blocktime.domain import NUMERIC_FEATURES
from blocktime.functions.categories import CATEGORICAL_FEATURES
from blocktime.operators.frames import cached
from blocktime.operators.sampling import keyed_shard
from blocktime.session import get_shared_dir

# Target number of shards that each task serialises in sequence when shards outnumber cores.
_SHARDS_PER_TASK = 8

# Maximum number of partial results merged in one step of the tree aggregation.
_FAN_IN = 64

_PACKED_SHARD_SCHEMA = "shard int, slots binary, numbers binary, labels binary"
_PARTIAL_SUMS_SCHEMA = "part int, name string, values binary"

Sums = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class ShardingConfig:
    """Target shard size (``rows``) and maximum number of training shards per round.

    The shards in a round are trained in parallel, so increase ``per_round`` to use more cores.
    """

    rows: int = 16_384
    per_round: int = 64

    def count(self, rows: int) -> int:
        """Return the number of shards needed for the given row count."""
        return max(1, math.ceil(rows / self.rows))


@dataclass(frozen=True, eq=False)
class Shard:
    """A deserialised shard: category slots, scaled numeric features and labels, sorted by key."""

    number: int
    is_train: bool
    slots: np.ndarray
    numbers: np.ndarray
    labels: np.ndarray

    def rows(self, indices: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, ...]:
        """Return the slots, numeric features and labels at ``indices`` (all rows by default)."""
        return self.slots[indices], self.numbers[indices], self.labels[indices]


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Shards partitioned by round, with numeric features stored as ``(x - centre) / scale``."""

    spark: SparkSession
    folder: str
    train_rows: int
    val_rows: int
    train_shards: int
    shards: int
    rounds: int
    centre: np.ndarray
    scale: np.ndarray

    def sum_over_round(
        self, round_index: int, shard_fn: Callable[[Shard], Sums]
    ) -> Sums:
        """Apply ``shard_fn`` to every shard in a round and sum the returned arrays by name."""
        train_shards = self.train_shards
        rounds = self.rounds
        path = f"{self.folder}/round={round_index}"
        if not storage.exists(self.spark, path):
            return {}

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _deserialize_shards(batches, train_shards):
                yield from _serialize_sums(
                    shard.number // rounds, shard_fn(shard)
                ).to_batches()

        def merge_branch(branch: pa.Table) -> pa.Table:
            return _serialize_sums(
                branch["branch"][0].as_py(), _merge_sums_in_order(branch)
            )

        shards_df = self.spark.read.schema(_PACKED_SHARD_SCHEMA).parquet(path)
        sums_df = shards_df.mapInArrow(map_shards, _PARTIAL_SUMS_SCHEMA)
        num_parts = math.ceil(self.shards / rounds)
        while num_parts > _FAN_IN:
            branches = sums_df.withColumn(
                "branch", expr(f"part DIV {_FAN_IN}")
            ).groupBy("branch")
            sums_df = branches.applyInArrow(merge_branch, _PARTIAL_SUMS_SCHEMA)
            num_parts = math.ceil(num_parts / _FAN_IN)
        return _merge_sums_in_order(sums_df.toArrow())


@contextmanager
def training_set(
    rows: DataFrame, key: str, sharding: ShardingConfig = ShardingConfig()
) -> Iterator[TrainingSet]:
    """Encode and shard labelled rows with non-null numeric features, scanning the input once.

    Rows whose ``split`` is not ``train`` form the validation set. They are sharded separately and
    do not affect the training shards. Rows that share a key must be exact duplicates. The shards
    remain in the shared directory until the context exits.
    """
    spark = rows.sparkSession
    is_train = col("is_train")
    encoded_df = rows.select(
        (col("split") == "train").alias("is_train"),
        col(key).alias("key"),
        "ontime",
        *(
            category.slot().alias(category.slot_name)
            for category in CATEGORICAL_FEATURES
        ),
        *NUMERIC_FEATURES,
    )
    with storage.scratch_folder(spark, get_shared_dir(spark)) as scratch_dir:
        with cached(encoded_df):
            train_rows, val_rows, centre, scale = _compute_split_sizes_and_scaling(
                encoded_df, is_train
            )
            train_shards = sharding.count(train_rows)
            total_shards = train_shards + sharding.count(val_rows)
            counts = (
                train_shards,
                total_shards,
                math.ceil(train_shards / sharding.per_round),
            )
            folder = f"{scratch_dir}/shards"
            data = TrainingSet(
                spark, folder, train_rows, val_rows, *counts, centre, scale
            )
            _write_shards(encoded_df, data)
        yield data


def _write_shards(encoded_df: DataFrame, data: TrainingSet) -> None:
    centre, scale = data.centre, data.scale

    def serialize(shard_rows: pa.Table) -> pa.Table:
        return _serialize_shard(shard_rows, centre, scale)

    shard_id = when(
        col("is_train"), keyed_shard(0, data.train_shards, "key")
    ).otherwise(
        keyed_shard(0, data.shards - data.train_shards, "key") + data.train_shards
    )
    num_cores = data.spark.sparkContext.defaultParallelism
    num_partitions = max(min(data.shards, num_cores), data.shards // _SHARDS_PER_TASK)
    grouped = (
        encoded_df.withColumn("shard", shard_id)
        .repartitionById(num_partitions, "shard")
        .groupBy("shard")
    )
    shards_df = grouped.applyInArrow(serialize, _PACKED_SHARD_SCHEMA)
    # Write one file per shard so that a round can be read with up to one task per shard.
    writer = shards_df.withColumn(
        "round", col("shard") % data.rounds
    ).write.partitionBy("round")
    writer.option("maxRecordsPerFile", 1).parquet(data.folder)


def _compute_split_sizes_and_scaling(
    rows: DataFrame, is_train: Column
) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Return the train and validation row counts, and each numeric feature's centre and scale.

    Scaling uses training rows only. Outlier delays would dominate a plain standard deviation and
    compress all other values, so the moments are computed after an arcsinh transform, and the
    interval of one standard deviation around the mean is transformed back.
    """
    asinh_cols = [when(is_train, asinh(name)) for name in NUMERIC_FEATURES]
    train_rows, val_rows, *moments = rows.agg(
        count_if(is_train),
        count_if(~is_train),
        array(*map(avg, asinh_cols)),
        array(*map(stddev_pop, asinh_cols)),
    ).first()
    if not train_rows:
        raise ValueError("there are no rows to train the model on")
    # Four decimals are enough for scaling, and remove floating-point noise from summation order.
    mean, stddev = np.around(moments, 4)
    scale = (np.sinh(mean + stddev) - np.sinh(mean - stddev)) / 2
    return train_rows, val_rows, np.sinh(mean), np.where(scale > 0, scale, 1.0)


def _serialize_shard(rows: pa.Table, centre: np.ndarray, scale: np.ndarray) -> pa.Table:
    """Serialise a shard as one row of three binary arrays, so epochs skip per-row conversion."""
    rows = rows.sort_by("key")
    slots = np.column_stack(
        [rows[category.slot_name].to_numpy() for category in CATEGORICAL_FEATURES]
    )
    numeric_values = np.column_stack(
        [rows[name].to_numpy() for name in NUMERIC_FEATURES]
    )
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "slots": [slots.astype(np.int32).tobytes()],
            "numbers": [((numeric_values - centre) / scale).tobytes()],
            "labels": [rows["ontime"].to_numpy().astype(np.int8).tobytes()],
        }
    )


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch], train_shards: int
) -> Iterator[Shard]:
    for batch in batches:
        for row in zip(*batch.columns):
            shard_id, slots, numeric_values, labels = (value.as_py() for value in row)
            yield Shard(
                shard_id,
                is_train=shard_id < train_shards,
                slots=np.frombuffer(slots, np.int32).reshape(len(labels), -1),
                numbers=np.frombuffer(numeric_values, np.float64).reshape(
                    len(labels), -1
                ),
                labels=np.frombuffer(labels, np.int8),
            )


def _serialize_sums(part_id: int, sums: Sums) -> pa.Table:
    return pa.table(
        {
            "part": pa.array([part_id] * len(sums), pa.int32()),
            "name": list(sums),
            "values": [
                np.asarray(values, np.float64).tobytes() for values in sums.values()
            ],
        }
    )


def _merge_sums_in_order(partial_sums: pa.Table) -> Sums:
    totals = {}
    for row in partial_sums.sort_by("part").to_pylist():
        totals[row["name"]] = totals.get(row["name"], 0) + np.frombuffer(row["values"])
    return totals
