"""DataFrame helpers that control partitioning, caching and evaluation without changing the data."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from blocktime.session import checkpoint

MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is at most ``max_bytes``.

    The DataFrame is checkpointed first, so it is computed once and every later join and
    micro-batch reads the same rows that were measured. Larger inputs fall back to a shuffle join,
    where adaptive query execution handles skewed keys.
    """
    lookup_df = checkpoint(lookup_df)
    # Each row has a header and one slot per column; non-numeric values may add padded extra bytes.
    row_bytes = lit(8 + 8 * len(lookup_df.schema))
    for field in lookup_df.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += coalesce(
                octet_length(col(field.name).cast("string")) + 7, lit(0)
            )
    (total_bytes,) = lookup_df.agg(F.sum(row_bytes)).first()
    return broadcast(lookup_df) if (total_bytes or 0) <= max_bytes else lookup_df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. fitted coefficients) via Arrow, avoiding Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if several filters reference it.

    Predicate pushdown inlines a projected expression into every filter term that uses it.
    Wrapping the expression in a generator prevents this.
    """
    return rows.withColumn(name, explode(array(expr)))


def split_generated_code(rows: DataFrame) -> DataFrame:
    """Force whole-stage codegen to start a new method here. This also blocks column pruning.

    Spark fuses consecutive projections into one method, and the JVM does not JIT-compile methods
    over 8,000 bytes, so they run at a third of the speed. A generator over all columns starts a
    new method.
    """
    return rows.select(inline(array(struct("*"))))


def ensure_min_partitions(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores, ahead of expensive per-row work.

    A scan that already has enough partitions, as any large one does, is not shuffled.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism)
        if scan_df.rdd.getNumPartitions() * 2 <= parallelism
        else scan_df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
