"""Shared options, sinks and deduplication for the streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blocktime.operators.frames import cached
from blocktime.session import session_settings
from blocktime.sinks.tables import PartitionedTable

_STATE_STORE_CONF = {
    # Keep state off-heap and upload only the changelog after each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    ``interval`` is the trigger interval; with None the job processes all available data and stops.
    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle
    partition count.
    """

    interval: str | None = "1 second"
    state_partitions: int | None = None


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep only the first row for each key, however late it or its duplicates arrive.

    Streaming deduplication has no map-side combine, so a burst of retries would all go to one
    task. Duplicates are therefore first removed within each Arrow batch, before the shuffle.
    Only the keys are sent to Python; the payloads stay in the JVM.
    """

    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pa.array(pc.index_in(keys, keys).to_numpy() == np.arange(len(keys)))

    # The result depends on the rest of the batch, so the optimiser must not push filters past it.
    is_first = arrow_udf(is_first_in_batch, "boolean").asNondeterministic()
    return stream.filter(is_first(key)).dropDuplicates([key])


def _start_query(
    stream: DataFrame,
    writer: DataStreamWriter,
    output: str,
    name: str,
    options: StreamOptions,
) -> StreamingQuery:
    spark = stream.sparkSession
    settings = {
        key: value
        for key, value in _STATE_STORE_CONF.items()
        if not spark.conf.get(key, None)
    }
    if options.state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    if options.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=options.interval)
    # A query copies the session's settings when it starts.
    with session_settings(spark, settings):
        return writer.start(checkpointLocation=f"{output}/checkpoints/{name}")


def start_file_sink(
    stream: DataFrame,
    output: str,
    name: str,
    options: StreamOptions,
    *partition_by: str,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append every row exactly once to ``<output>/<name>``.

    Read from that root directory, not a subdirectory, so Spark skips files from failed attempts.
    """
    writer = stream.writeStream.format(file_format).option("path", f"{output}/{name}")
    return _start_query(
        stream, writer.partitionBy(*partition_by), output, name, options
    )


def start_foreach_batch(
    stream: DataFrame,
    output: str,
    name: str,
    options: StreamOptions,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "update",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch. It must be idempotent: a restart can rerun it."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start_query(stream, writer, output, name, options)


def upsert_batches(
    stream: DataFrame,
    table: PartitionedTable,
    options: StreamOptions,
    keys: Sequence[str],
    order: Sequence[str],
) -> StreamingQuery:
    """Upsert each micro-batch into a table, keeping the latest row per key by ``order``."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            replace(table, spark=batch_df.sparkSession).upsert(batch_df, keys, order)

    output, _, name = table.path.rpartition("/")
    return start_foreach_batch(
        stream.select(*table.columns), output, name, options, upsert_batch
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active = list(queries)
    try:
        while active:
            active = [
                query for query in active if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active:
            query.stop()
