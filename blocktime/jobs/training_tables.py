"""Pipeline that builds the model jobs' input tables from raw archives."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.jobs.ingest import (
    ArchiveSource,
    ingest_monthly_archives,
    read_ingested_flights,
)
from blocktime.jobs.stages import run_stages
from blocktime.operators.frames import broadcast_if_small
from blocktime.operators.populations import get_model_flights
from blocktime.operators.sampling import assign_train_days
from blocktime.schemas import MODEL_INPUT_SCHEMA
from blocktime.sinks.files import write_parquet
from blocktime.sources.tables import FolderSource


def archives_to_training_tables(
    spark: SparkSession,
    archives: ArchiveSource,
    output: str,
    run_id: str,
    seed: int = 42,
    days_table: str = "traindays",
    labelled_table: str = "modelvars",
) -> DataFrame:
    """Ingest archives, then write the training days table and the labelled flights table.

    The output folder can then be used as a source with both tables under the given names. Rerunning
    with the same ``run_id`` skips completed stages. Returns the labelled rows as read back, joined
    with their ``is_train_day`` flag.
    """
    days_path, labelled_path = (
        f"{output}/{name}.parquet" for name in (days_table, labelled_table)
    )

    def write_train_days() -> None:
        write_parquet(
            assign_train_days(read_ingested_flights(spark, output), seed), days_path
        )

    def write_labelled_flights() -> None:
        flights = get_model_flights(read_ingested_flights(spark, output))
        write_parquet(
            flights.select("archive_id", "fl_date", "ontime", *MODEL_INPUT_SCHEMA),
            labelled_path,
        )

    run_stages(
        spark,
        output,
        run_id,
        ingest=lambda: ingest_monthly_archives(spark, archives, output),
        days=write_train_days,
        labelled=write_labelled_flights,
    )
    traindays = broadcast_if_small(
        FolderSource(spark, output).read("traindays", days_table)
    )
    labelled_df = spark.read.parquet(labelled_path).join(traindays, "fl_date", "left")
    return labelled_df.select(
        "archive_id", "fl_date", "is_train_day", "ontime", *MODEL_INPUT_SCHEMA
    )
