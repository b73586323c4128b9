"""Corpus table schemas and document helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)

from blocktime.session import new_run_folder

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Lookup tables measured at up to this size are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{corpus_dir}/{name}.parquet"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def row_key() -> Column:
    """Return a non-null key that rows share only if they have the same ID and text."""
    return concat_ws(":", col("doc_id"), xxhash64(text_or_empty()))


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its ID as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``row_key`` in ``keys``, shuffling the texts only once."""
    key_col = unique_column_name(docs, "row_key")
    deduplicated = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return deduplicated.join(
        keys.select(col("row_key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def materialise_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so it is computed once.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
