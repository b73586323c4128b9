"""Executor-side helpers for ZIP archives and their CSV members, for which Spark has no reader.

Members are streamed in blocks and never written to disk, so a large uncompressed size or an unsafe
member name (path traversal) is harmless.
"""

import csv
import hashlib
import io
import lzma
import math
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import TextIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv

BLOCK_BYTES = 4 * 1024 * 1024

# Exceptions that zipfile raises for truncated, corrupt, encrypted or non-ZIP content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def is_valid_zip(content: bytes) -> bool:
    """Return whether the content is a ZIP file whose members all decompress and pass CRC checks."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return archive.testzip() is None
    except _CORRUPT_ARCHIVE_ERRORS:
        return False


def iter_member_parts(
    content: bytes, block_bytes: int
) -> Iterator[tuple[str, int, str, int, bytes]]:
    """Yield ``(name, size, md5, part_index, data)`` for each part of each file in a valid archive."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in archive.infolist():
            if member.is_dir():
                continue
            with archive.open(member) as stream:
                digest = hashlib.file_digest(stream, "md5").hexdigest()
            with archive.open(member) as stream:
                for part_index in range(
                    max(1, math.ceil(member.file_size / block_bytes))
                ):
                    yield member.filename, member.file_size, digest, part_index, stream.read(
                        block_bytes
                    )


def csv_blocks(content: bytes, block_bytes: int) -> Iterator[tuple[list[str], str]]:
    """Yield ``(header, block)`` pairs from an archive's CSV members, split at record boundaries."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in archive.infolist():
            if not member.filename.lower().endswith(".csv"):
                continue
            with io.TextIOWrapper(
                archive.open(member), "utf-8-sig", "replace", ""
            ) as stream:
                header = next(filter(None, csv.reader(stream)), [])
                while chunk := stream.read(block_bytes):
                    yield header, _read_to_record_end(chunk, stream)


def _read_to_record_end(start: str, text: TextIO) -> str:
    """Extend ``start`` by reading from ``text`` up to the next unquoted line break."""
    chunks, quote_count = [start], start.count('"')
    while (quote_count % 2 or chunks[-1][-1] not in "\r\n") and (
        line := text.readline()
    ):
        chunks.append(line)
        quote_count += line.count('"')
    return "".join(chunks)


def split_records(
    header: Sequence[str], block: pa.Buffer, fields: Sequence[str]
) -> tuple[pa.Table, list[str]]:
    """Parse a CSV block into a table of ``fields`` and a list of rows with the wrong field count."""
    malformed_rows = []

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        malformed_rows.append(row.text)
        return "skip"

    records = arrow_csv.read_csv(
        block,
        arrow_csv.ReadOptions(
            column_names=header, block_size=block.size + 1, use_threads=False
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(fields, pa.string()),
            include_columns=fields,
            include_missing_columns=True,
        ),
    )
    return records, malformed_rows


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of about ``batch_bytes``, estimated from the last column."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[-1] or b"") + 100
        if size >= batch_bytes:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes``, estimated from the last column."""
    for batch in batches:
        start, size = 0, 0
        for end, length in enumerate(
            pc.binary_length(batch.columns[-1]).to_pylist(), start=1
        ):
            size += length + 100
            if size >= slice_bytes or end == batch.num_rows:
                yield batch.slice(start, end - start)
                start, size = end, 0
