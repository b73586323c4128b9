"""Builders for synthetic test input."""

import io
import zipfile
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


def airport_line(
    seq_id: str,
    latitude: str,
    longitude: str,
    country: str = "United States",
    name: str = '"Field ""A"", North"',
) -> str:
    """Build one line of the airport CSV file."""
    fields = {0: seq_id, 3: name, 7: country, 21: latitude, 26: longitude}
    return ",".join(fields.get(position, "") for position in range(29))


def build_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive with the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def append_table_file(data_dir: Path, name: str, rows: pa.Table) -> None:
    """Append a Parquet file to a streaming source table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")
