"""Reading and validation of scoring requests: JSON documents with the six model inputs."""

import json
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from blocktime.functions.json_values import json_number, json_string
from blocktime.operators.frames import create_local_dataframe
from blocktime.operators.json_objects import parse_objects
from blocktime.schemas import MODEL_INPUT_SCHEMA

RequestSource = str | os.PathLike | Mapping | Sequence[Mapping] | DataFrame


def read_score_requests(spark: SparkSession, source: RequestSource) -> DataFrame:
    """Load requests from files or memory as ``request_id`` and JSON ``body`` columns.

    For a path or glob, each file holds one document and its ID is a hash of the file path.
    Dictionaries get sequential IDs starting at 1. A DataFrame must already have both columns.
    """
    if isinstance(source, DataFrame):
        return source.select("request_id", "body")
    if isinstance(source, str | os.PathLike):
        return spark.read.text(os.fspath(source), wholetext=True).select(
            xxhash64("_metadata.file_path").alias("request_id"),
            col("value").alias("body"),
        )
    records = [source] if isinstance(source, Mapping) else source
    if not isinstance(records, list | tuple) or not all(
        isinstance(r, Mapping) for r in records
    ):
        raise ValueError(
            "requests must be a path to JSON files, a dictionary, a list of dictionaries or a"
            f" DataFrame, not {type(source).__name__}"
        )
    rows = enumerate((json.dumps(dict(record)) for record in records), start=1)
    return create_local_dataframe(spark, rows, "request_id bigint, body string")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``status``, ``bad_field`` and the six model inputs, which are null for invalid requests.

    The status is ``ok``, ``not_object``, or, for the first invalid field, ``missing_field`` or
    ``wrong_type``. Only invalid requests retain their ``body``, for debugging.
    """
    typed_cols = {
        name: (json_number if dtype == "double" else json_string)(col(name))
        for name, dtype in MODEL_INPUT_SCHEMA.items()
    }
    is_malformed = ~col("readable")
    status = when(is_malformed, "not_object")
    bad_field = when(is_malformed, None)
    for name, value in typed_cols.items():
        error_code = when(col(name).isNull(), "missing_field").otherwise("wrong_type")
        is_invalid = col(f"typed_{name}").isNull()
        status = status.when(is_invalid, error_code)
        bad_field = bad_field.when(is_invalid, name.upper())
    is_ok = col("status") == "ok"
    return (
        parse_objects(requests, "body", MODEL_INPUT_SCHEMA)
        .withColumns({f"typed_{name}": value for name, value in typed_cols.items()})
        .withColumns({"status": status.otherwise("ok"), "bad_field": bad_field})
        .select(
            *requests.drop("body").columns,
            when(~is_ok, col("body")).alias("body"),
            "status",
            "bad_field",
            *(
                when(is_ok, col(f"typed_{name}")).alias(name)
                for name in MODEL_INPUT_SCHEMA
            ),
        )
    )
