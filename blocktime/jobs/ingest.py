"""Batch ingestion of archives and incremental filings into flight tables."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, trunc, when

from blocktime import storage
from blocktime.domain import REJECT_REASON
from blocktime.schemas import FLIGHT_REPORT_SCHEMA, TABLE_SCHEMAS
from blocktime.session import checkpoint
from blocktime.sinks.quarantine import (
    OUTCOME_COL,
    OUTCOMES,
    filter_accepted,
    with_outcome,
    write_with_quarantine,
)
from blocktime.sinks.tables import PartitionedTable
from blocktime.sources.archives import (
    YearMonth,
    deduplicate_fetches,
    validate_archives,
    name_ending,
    read_archive_files,
    read_members,
    read_records,
    select_archives,
    limit_arrow_batch_size,
)

# An archive table, or a staging folder of ZIP files.
ArchiveSource = DataFrame | str

INGESTED_RECORD_SCHEMA = {
    "archive_id": "bigint",
    "year": "int",
    "month": "int",
    **FLIGHT_REPORT_SCHEMA,
    "rejected_text": "string",
    REJECT_REASON: "string",
    OUTCOME_COL: "string",
}

FETCH_SCHEMA = {
    "archive_id": "bigint",
    "file_path": "string",
    "fetched_at": "timestamp",
    "year": "int",
    "month": "int",
    REJECT_REASON: "string",
}

# The folder where the streaming ingest catalogs its fetches. Streaming and batch ingest use
# different table layouts, so each refuses to write to the other's destination.
STREAM_CATALOG_TABLE = "archive_catalog"

# The natural key that identifies a flight across filings.
FLIGHT_KEY = ("fl_date", "carrier", "flight_number", "origin")


class MissingArchiveError(LookupError):
    """Raised when an explicitly requested month has no valid archive."""


def parse_month(year: int | str, month: int | str) -> YearMonth:
    """Parse a year and month from integers or strings, so ``03`` and ``3`` are the same month."""
    if not 1 <= int(month) <= 12:
        raise ValueError(f"{month!r} is not a month")
    return int(year), int(month)


def get_record_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of accepted and quarantined records, each partitioned by year and month."""
    return PartitionedTable(
        spark,
        f"{output}/flights",
        INGESTED_RECORD_SCHEMA,
        (OUTCOME_COL, "year", "month"),
    )


def read_ingested_flights(spark: SparkSession, output: str) -> DataFrame:
    """The flight table of a destination, as the batch or the streaming ingest wrote it."""
    return filter_accepted(get_record_table(spark, output).read()).drop("rejected_text")


def get_rejected_archives_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of all rejected fetches and their reject reasons."""
    return PartitionedTable(
        spark, f"{output}/unusable_archives", FETCH_SCHEMA, ("year",)
    )


def quarantine_invalid_archives(catalog: DataFrame, output: str) -> None:
    """Upsert the archives that failed validation into :func:`get_rejected_archives_table`."""
    rejected_df = catalog.filter(col(REJECT_REASON).isNotNull())
    get_rejected_archives_table(catalog.sparkSession, output).upsert(
        rejected_df, ["archive_id"], ["fetched_at"]
    )


def parse_selected_archives(archives: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Parse the selected archives into records, each marked as accepted or quarantined."""
    return with_outcome(read_records(select_archives(archives, selected_df)))


def ingest_monthly_archives(
    spark: SparkSession,
    archives: ArchiveSource,
    output: str,
    months: Iterable[tuple[int | str, int | str]] | None = None,
    fetch: str = "latest",
) -> list[YearMonth]:
    """Ingest the given months, or all available months, and return the months loaded.

    Fetches are deduplicated by path, keeping the ``latest`` valid one, or the ``earliest`` to get
    the data as originally reported. Only the partitions of the loaded months are overwritten.
    Raises :class:`MissingArchiveError` before any write if a requested month has no valid archive.
    """
    requested_months = (
        None if months is None else sorted({parse_month(*month) for month in months})
    )
    if isinstance(archives, str):
        archives = read_archive_files(spark, archives, requested_months)
    if requested_months is not None:
        # Parquet can push a suffix filter down to its dictionary and skip other months' content.
        suffix_filters = (
            col("file_path").endswith(name_ending(month)) for month in requested_months
        )
        archives = archives.filter(reduce(or_, suffix_filters, lit(False)))

    with limit_arrow_batch_size(archives.sparkSession):
        return _load_archives(
            archives,
            checkpoint(validate_archives(archives)),
            output,
            requested_months or (),
            fetch,
        )


def _load_archives(
    archives: DataFrame,
    catalog: DataFrame,
    output: str,
    required: Iterable[YearMonth],
    fetch: str,
) -> list[YearMonth]:
    spark = archives.sparkSession
    if storage.exists(spark, f"{output}/{STREAM_CATALOG_TABLE}"):
        raise FileExistsError(
            f"the flight table in {output} belongs to a streaming ingest"
        )
    valid_df = catalog.filter(col(REJECT_REASON).isNull())
    available_months = sorted(
        map(tuple, valid_df.select("year", "month").distinct().collect())
    )
    if missing_months := [month for month in required if month not in available_months]:
        month_labels = ", ".join(f"{year}-{month:02}" for year, month in missing_months)
        raise MissingArchiveError(f"no usable archive for {month_labels}")

    quarantine_invalid_archives(catalog, output)
    table = get_record_table(spark, output)
    table.replace(
        parse_selected_archives(archives, deduplicate_fetches(catalog, fetch)),
        [
            table.partition(outcome, *month)
            for month in available_months
            for outcome in OUTCOMES
        ],
    )
    return available_months


def ingest_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Ingest all archives under a folder without modifying it, and return a per-file summary.

    A file's ``status`` is ``loaded``, ``unreadable`` or ``misnamed``. Its ``flights``,
    ``bad_records`` and ``arr_delay_sum`` are computed from the written table.
    """
    archives = read_archive_files(spark, folder)
    with limit_arrow_batch_size(spark):
        catalog = checkpoint(validate_archives(archives))
        _load_archives(archives, catalog, output, required=(), fetch="latest")
    totals_df = (
        get_record_table(spark, output)
        .read()
        .groupBy("archive_id")
        .agg(
            count_if(col(REJECT_REASON).isNull()).alias("flights"),
            count(REJECT_REASON).alias("bad_records"),
            F.sum("arr_delay").alias("arr_delay_sum"),
        )
    )
    status = coalesce(REJECT_REASON, lit("loaded")).alias("status")
    files_df = catalog.select("archive_id", "file_path", "year", "month", status)
    return files_df.join(totals_df, "archive_id", "left").fillna(
        0, ["flights", "bad_records"]
    )


def reingest_month(
    spark: SparkSession,
    archives: ArchiveSource,
    year: int | str,
    month: int | str,
    output: str,
) -> None:
    """Re-ingest one month, leaving the files of all other partitions untouched."""
    ingest_monthly_archives(spark, archives, output, [(year, month)])


def extract_members(
    spark: SparkSession, archives: ArchiveSource, output: str
) -> DataFrame:
    """Store the bytes of every member of every readable archive, and return the members' metadata.

    Members are stored as rows keyed by archive, name and part, so a name is never used as a path.
    Unreadable archives are quarantined.
    """
    if isinstance(archives, str):
        archives = read_archive_files(spark, archives)
    with limit_arrow_batch_size(archives.sparkSession):
        parts_df = filter_accepted(
            write_with_quarantine(read_members(archives), f"{output}/members")
        )
    return parts_df.filter("part = 0").select(
        "archive_id", "member_name", "size_bytes", "md5"
    )


def get_current_flight_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of latest filings per flight and quarantined filings, partitioned by month."""
    schema = {
        **TABLE_SCHEMAS["flights"],
        "rejected_id": "bigint",
        REJECT_REASON: "string",
        OUTCOME_COL: "string",
        "fl_month": "date",
    }
    return PartitionedTable(
        spark, f"{output}/current_flights", schema, (OUTCOME_COL, "fl_month")
    )


def upsert_filings(filings: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of filings into the current flights table, and return its accepted rows.

    Each flight keeps the filing with the latest ``loaded_at``, so loads are idempotent and can
    arrive out of order. Filings with a null key column are quarantined, keyed by their own id.
    """
    has_null_key = reduce(or_, (col(name).isNull() for name in FLIGHT_KEY))
    validated_df = filings.withColumns(
        {
            "rejected_id": when(has_null_key, col("flight_id")),
            REJECT_REASON: when(has_null_key, "incomplete_key"),
            "fl_month": trunc("fl_date", "month"),
        }
    )
    table = get_current_flight_table(filings.sparkSession, output)
    table.upsert(
        with_outcome(validated_df),
        [*FLIGHT_KEY, "rejected_id"],
        ["loaded_at", "flight_id"],
    )
    return filter_accepted(table.read()).select(*TABLE_SCHEMAS["flights"])
