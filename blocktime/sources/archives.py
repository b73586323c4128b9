"""Readers for monthly ZIP archives of flight reports.

An archive table has one row per fetch: ``archive_id``, ``file_path``, ``fetched_at`` and
``content``. Fetches of the same path are deduplicated on a metadata-only catalog, so the archive
content never goes through an aggregation.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    timestamp_millis,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blocktime import storage
from blocktime.domain import REJECT_REASON
from blocktime.functions.parsing import parse_text
from blocktime.operators.frames import broadcast_if_small, create_local_dataframe
from blocktime.operators.ordering import get_latest_per_key
from blocktime.schemas import FLIGHT_REPORT_SCHEMA, to_ddl
from blocktime.session import checkpoint, session_settings
from blocktime.sources import unzip

YearMonth = tuple[int, int]

# Archive file names end with the year and the month. The month is not zero-padded.
_ARCHIVE_NAME_PATTERN = r"_([0-9]{4})_([1-9]|1[0-2])\.zip\z"

# Batch size for Python workers. Parsing small members takes many times their size in memory.
_BATCH_BYTES = 1024 * 1024

_ARCHIVE_KEY_FIELDS = [
    ("archive_id", pa.int64()),
    ("year", pa.int32()),
    ("month", pa.int32()),
]
_BLOCK_SCHEMA = pa.schema(
    [
        *_ARCHIVE_KEY_FIELDS,
        ("block", pa.int32()),
        ("header", pa.list_(pa.string())),
        ("text", pa.string()),
    ]
)
_MEMBER_PART_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("member_name", pa.string()),
        ("size_bytes", pa.int64()),
        ("md5", pa.string()),
        ("part", pa.int32()),
        ("content", pa.binary()),
    ]
)


def name_ending(month: YearMonth) -> str:
    """Return the file name suffix of the given month's archive."""
    return "_{:04}_{}.zip".format(*month)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python workers to about 1 MB.

    Spark's default is up to 64 MB per batch. A single row is never split.
    """
    batch_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    return session_settings(spark, batch_conf)


def read_archive_files(
    spark: SparkSession, folder: str, months: Sequence[YearMonth] | None = None
) -> DataFrame:
    """Recursively read the files in a staging directory as an archive table.

    If ``months`` is given, only matching files are opened. ``fetched_at`` is the modification time.
    """
    suffixes = tuple(map(name_ending, months or ()))
    name_glob = "*{" + ",".join(suffixes) + "}" if suffixes else "*"
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_glob
    )
    files = reader.load(folder).select("path", "modificationTime", "content")
    hidden_files = storage.find_files(spark, folder, "_*.zip")
    if hidden_files := [
        (uri, mtime) for uri, mtime in hidden_files if uri.endswith(suffixes or "")
    ]:
        files = files.union(_read_hidden_files(spark, hidden_files))
    return files.select(
        xxhash64("path", "modificationTime").alias("archive_id"),
        col("path").alias("file_path"),
        col("modificationTime").alias("fetched_at"),
        "content",
    )


def _read_hidden_files(
    spark: SparkSession, files: Sequence[tuple[str, int]]
) -> DataFrame:
    """Read underscore-prefixed files directly on the executors, since Spark's readers skip them."""
    schema = pa.schema(
        {"path": pa.string(), "changed": pa.int64(), "content": pa.binary()}
    )

    def read_bytes(uri: str) -> bytes:
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_file(path) as file:
            return file.read()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((uri, mtime, read_bytes(uri)) for uri, mtime in _iter_rows(batches))
        return unzip.to_record_batches(rows, schema, unzip.BLOCK_BYTES)

    paths_df = create_local_dataframe(spark, files, "path string, changed bigint")
    contents_df = paths_df.mapInArrow(read_files, from_arrow_schema(schema))
    return contents_df.withColumn("changed", timestamp_millis("changed"))


def with_year_month(archives: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` from the file name. Both are null if the name is invalid."""
    has_valid_name = col("file_path").rlike(_ARCHIVE_NAME_PATTERN)
    return archives.withColumns(
        {
            name: when(
                has_valid_name,
                regexp_extract("file_path", _ARCHIVE_NAME_PATTERN, group).try_cast(
                    "int"
                ),
            )
            for group, name in enumerate(("year", "month"), start=1)
        }
    )


def validate_archives(archives: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``reject_reason`` (null if valid), and drop ``content``."""

    @arrow_udf("boolean")
    def is_valid_archive(contents: pa.Array) -> pa.Array:
        return pa.array(
            [unzip.is_valid_zip(content.as_py()) for content in contents], pa.bool_()
        )

    reason = when(col("year").isNull(), "misnamed").when(
        ~is_valid_archive("content"), "unreadable"
    )
    return with_year_month(archives).withColumn(REJECT_REASON, reason).drop("content")


def deduplicate_fetches(catalog: DataFrame, keep: str = "latest") -> DataFrame:
    """Keep the ``latest`` or ``earliest`` valid fetch of each path in a validated catalog."""
    if keep not in ("latest", "earliest"):
        raise ValueError(f"fetch must be 'latest' or 'earliest', not {keep!r}")
    valid_df = catalog.where(col(REJECT_REASON).isNull())
    order_by = ["fetched_at", "archive_id"]
    return get_latest_per_key(
        valid_df, ["file_path"], order_by, reverse=keep == "earliest"
    )


def select_archives(archives: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the archives, including content, whose ``archive_id`` appears in ``catalog``."""
    return archives.join(
        broadcast_if_small(catalog.select("archive_id")), "archive_id", "semi"
    )


def read_records(
    archives: DataFrame,
    columns: Mapping[str, str] = FLIGHT_REPORT_SCHEMA,
    block_bytes: int = unzip.BLOCK_BYTES,
) -> DataFrame:
    """Parse valid archives into typed CSV records with ``archive_id``, ``year`` and ``month``.

    A record whose field count differs from its header's gets a ``reject_reason``, with its raw text
    in ``rejected_text``. Decompression is not splittable, but parsing is: members are split into
    blocks, and one shuffle both spreads large members across tasks and groups small ones by month.
    """
    key_cols = [name for name, _ in _ARCHIVE_KEY_FIELDS]
    fields = [name.upper() for name in columns]

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (*keys, block_index, header, text)
            for *keys, content in _iter_rows(batches)
            for block_index, (header, text) in enumerate(
                unzip.csv_blocks(content, block_bytes)
            )
        )
        return unzip.to_record_batches(blocks, _BLOCK_SCHEMA, block_bytes)

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in unzip.slice_batches(batches, _BATCH_BYTES):
            tables, row_counts = [], []
            for header, text in zip(blocks["header"].to_pylist(), blocks["text"]):
                records, malformed_rows = unzip.split_records(
                    header, text.as_buffer(), fields
                )
                tables += [
                    records,
                    pa.table({"rejected_text": pa.array(malformed_rows, pa.string())}),
                ]
                row_counts.append(records.num_rows + len(malformed_rows))
            table = pa.concat_tables(tables, promote_options="default").combine_chunks()
            keys = blocks.select(key_cols).take(
                np.repeat(np.arange(len(row_counts)), row_counts)
            )
            column_names = [*key_cols, *columns, "rejected_text"]
            yield from pa.table(
                [*keys.columns, *table.columns], column_names
            ).to_batches()

    raw_schema = to_ddl(dict.fromkeys([*columns, "rejected_text"], "string"))
    return (
        with_year_month(archives)
        .select(*key_cols, "content")
        .mapInArrow(extract_blocks, from_arrow_schema(_BLOCK_SCHEMA))
        .hint("rebalance", "year", "month", "block")
        .mapInArrow(
            parse_blocks, f"archive_id bigint, year int, month int, {raw_schema}"
        )
        .select(
            *key_cols,
            *(
                parse_text(col(name), dtype).alias(name)
                for name, dtype in columns.items()
            ),
            "rejected_text",
            when(col("rejected_text").isNotNull(), "wrong_field_count").alias(
                REJECT_REASON
            ),
        )
    )


def read_members(
    archives: DataFrame, block_bytes: int = unzip.BLOCK_BYTES
) -> DataFrame:
    """Extract every archive member as numbered parts, each with the whole file's size and MD5.

    A corrupt archive produces a single row with a ``reject_reason``.
    """

    def iter_parts(archive_id: int, content: bytes) -> Iterator[tuple]:
        if not unzip.is_valid_zip(content):
            yield archive_id, None, None, None, None, None
            return
        for part in unzip.iter_member_parts(content, block_bytes):
            yield archive_id, *part

    def extract_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            part for archive in _iter_rows(batches) for part in iter_parts(*archive)
        )
        return unzip.to_record_batches(rows, _MEMBER_PART_SCHEMA, block_bytes)

    return (
        archives.select("archive_id", "content")
        .mapInArrow(extract_members, from_arrow_schema(_MEMBER_PART_SCHEMA))
        .withColumn(REJECT_REASON, when(col("member_name").isNull(), "unreadable"))
    )


def audit_archives(archives: DataFrame) -> DataFrame:
    """Return each fetch's ``status``, with valid and invalid record counts for ``current`` fetches.

    The other statuses are ``misnamed``, ``unreadable`` and ``superseded``.
    """
    with limit_arrow_batch_size(archives.sparkSession):
        catalog = checkpoint(validate_archives(archives))
        current_df = deduplicate_fetches(catalog).select(
            "archive_id", lit(True).alias("current")
        )
        counts_df = checkpoint(
            read_records(select_archives(archives, current_df), {"fl_date": "string"})
            .groupBy("archive_id")
            .agg(count("*").alias("records"), count(REJECT_REASON).alias("bad"))
        )
    is_current = col("current")
    status = when(is_current, "current").otherwise(
        coalesce(REJECT_REASON, lit("superseded"))
    )
    return (
        catalog.join(current_df, "archive_id", "left")
        .join(counts_df, "archive_id", "left")
        .fillna(0, ["records", "bad"])
        .select(
            "archive_id",
            "year",
            "month",
            status.alias("status"),
            when(is_current, col("records") - col("bad")).alias("good_records"),
            when(is_current, col("bad")).alias("bad_records"),
        )
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield rows from Arrow batches, copying one at a time because each may be large."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield [value.as_py() for value in row]
