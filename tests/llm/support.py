"""Corpus builders and assertion helpers for the tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blocktime.operators.frames import create_local_dataframe
from tests.support import rows

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "result row_key identity rate name node other component digest version cell count row place"
).split()


def make_documents(
    spark: SparkSession, pairs: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_dataframe(spark, pairs, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.withColumns(
        {name: lit("theirs") for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged."""
    assert set(rows(result.select(*INTERNAL_COLUMN_NAMES))) == {
        ("theirs",) * len(INTERNAL_COLUMN_NAMES)
    }


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ne ru sa ti vo"
) -> list[str]:
    """Generate random words from the given syllables."""
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, num_sentences: int = 8) -> str:
    """Generate sentences of random words."""
    return " ".join(
        " ".join(words(rng, 12)).capitalize() + "." for _ in range(num_sentences)
    )


def read_sample_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table without Spark."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_document_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result for ``sql`` on the same documents."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(data_dir, "documents.parquet"))
        )
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert rows(actual) == rows(expected)
