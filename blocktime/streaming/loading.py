"""Streaming jobs that incrementally update the flight table and the decision table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from blocktime.jobs.decisions import write_decision_table
from blocktime.jobs.ingest import (
    FETCH_SCHEMA,
    STREAM_CATALOG_TABLE,
    quarantine_invalid_archives,
    get_record_table,
    parse_selected_archives,
)
from blocktime.operators.decision_table import (
    choose_thresholds,
    count_by_distance,
    compute_exact_rate_grid,
)
from blocktime.operators.frames import broadcast_if_small, cached
from blocktime.operators.populations import get_training_flights
from blocktime.session import checkpoint
from blocktime.sinks.quarantine import OUTCOMES
from blocktime.sinks.tables import PartitionedTable
from blocktime.sources.archives import (
    deduplicate_fetches,
    validate_archives,
    limit_arrow_batch_size,
)
from blocktime.streaming.runtime import StreamOptions, start_foreach_batch


def archive_catalog(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the catalog with one row per fetch seen by :func:`ingest_archives`, valid or not."""
    path = f"{output}/{STREAM_CATALOG_TABLE}"
    columns = {**FETCH_SCHEMA, "batch": "bigint"}
    return PartitionedTable(spark, path, columns, ("year", "month", "batch"))


def load_archive_batch(archives: DataFrame, batch_id: int, output: str) -> None:
    """Load one micro-batch of new archives into the flight table.

    Each batch writes its own partition under year and month. A catalog of all fetches identifies
    the earlier partitions that contain a superseded archive, and only those are rewritten. The
    catalog is read only for the months in the batch.
    """
    spark = archives.sparkSession
    catalog = archive_catalog(spark, output)
    monthly_table = get_record_table(spark, output)
    record_table = replace(
        monthly_table,
        columns={**monthly_table.columns, "batch": "bigint"},
        partition_by=(*monthly_table.partition_by, "batch"),
    )
    batch_col = lit(batch_id).cast("bigint")

    incoming = checkpoint(validate_archives(archives).withColumn("batch", batch_col))
    months = replace(catalog, partition_by=("year", "month")).partitions_of(incoming)
    catalog.replace(catalog.clustered(incoming))
    quarantine_invalid_archives(incoming, output)
    existing = (
        catalog.read(months)
        .filter(col("batch") < batch_id)
        .join(incoming, "file_path", "semi")
    )
    selected = deduplicate_fetches(existing.unionByName(incoming)).filter(
        col("batch") == batch_id
    )

    if record_table.exists():
        superseded = deduplicate_fetches(existing).join(
            selected.select("file_path"), "file_path", "semi"
        )
        stale_partitions = (
            superseded.select("year", "month", "batch").distinct().collect()
        )
        if stale_partitions:
            superseded_ids = broadcast_if_small(superseded.select("archive_id"))
            record_table.rewrite(
                [
                    record_table.partition(outcome, *partition)
                    for partition in stale_partitions
                    for outcome in OUTCOMES
                ],
                lambda df: df.join(superseded_ids, "archive_id", "anti"),
            )
    record_table.replace(
        parse_selected_archives(archives, selected).withColumn("batch", batch_col)
    )


def ingest_archives(
    archives: DataFrame, output: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Load the latest valid fetch of each path into the flight table, regardless of arrival order.

    Read the table with :func:`~blocktime.jobs.ingest.read_ingested_flights`.
    """
    spark = archives.sparkSession
    if (
        get_record_table(spark, output).exists()
        and not archive_catalog(spark, output).exists()
    ):
        raise FileExistsError(
            f"the flight table in {output} belongs to the batch ingest"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with limit_arrow_batch_size(batch_df.sparkSession):
            load_archive_batch(batch_df, batch_id, output)

    return start_foreach_batch(archives, output, "flights", options, process_batch)


def maintain_decision_table(
    flights: DataFrame,
    traindays: DataFrame,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Overwrite the exact decision table after each micro-batch of flights.

    The state is the count per distance and minute of delay, which is enough to compute the bin
    edges and grid cells. Individual flights are never stored or reread.
    """

    def process_batch(counts: DataFrame, _: int) -> None:
        with cached(counts):
            write_decision_table(
                choose_thresholds(compute_exact_rate_grid(counts)), output
            )

    counts = count_by_distance(get_training_flights(flights, traindays))
    return start_foreach_batch(
        counts, output, "decision_table", options, process_batch, mode="complete"
    )
