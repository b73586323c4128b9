"""Readers for labelled CSV training files and for CSV files with positional fields."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from blocktime.domain import REJECT_REASON
from blocktime.functions.parsing import split_csv_line, finite_or_null, whole_number
from blocktime.operators.frames import with_column_evaluated_once
from blocktime.schemas import MODEL_INPUT_SCHEMA, to_ddl
from blocktime.sinks.files import CSV_OPTIONS

# By default Spark reads both a missing value and "" as null. With a null sentinel that never occurs
# in the data, only missing values are read as null.
_NULL_SENTINEL = "\0"


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(
        **CSV_OPTIONS,
        nullValue=_NULL_SENTINEL,
        multiLine=multiline,
        enforceSchema=False,
    )


def read_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read the output of :func:`~blocktime.sinks.files.write_csv`, preserving every value."""
    return _csv_reader(spark, multiline=True).csv(
        path, to_ddl(columns), mode="FAILFAST"
    )


def read_labelled_csv(
    spark: SparkSession, pattern: str, label: str = "ONTIME", multiline: bool = True
) -> DataFrame:
    """Read training files matching a glob into ``row_id``, ``label`` and the six model inputs.

    Header columns may be in any order and case, but the read fails if headers differ between
    files. A record whose label is not 0 or 1 gets a ``reject_reason``. If the files have no
    ``ROW_ID`` column, IDs are generated on read.

    Pass ``multiline=False`` to let Spark split large files that have no quoted line breaks.
    """
    try:
        header = _csv_reader(spark, multiline).csv(pattern).columns
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"no CSV file matches {pattern}") from error
        raise
    header_cols = {name.lower() for name in header}
    if missing := [
        name.upper()
        for name in (label, *MODEL_INPUT_SCHEMA)
        if name.lower() not in header_cols
    ]:
        raise ValueError(
            f"the files matching {pattern} lack the columns {', '.join(missing)}"
        )

    dtypes = {"row_id": "bigint", **MODEL_INPUT_SCHEMA}
    schema = StructType.fromDDL(
        to_ddl({name: dtypes.get(name.lower(), "string") for name in header})
    )
    # Spark assigns a positional name to a column with an empty header, such as a row index. Restore
    # the raw name that the parser sees so that Spark can still validate every file's header.
    for index, field in enumerate(schema):
        if field.name == f"_c{index}":
            raw_name = (
                _csv_reader(spark, multiline).csv(pattern, header=False).first()[index]
            )
            field.name = _NULL_SENTINEL if raw_name is None else raw_name
    records = _csv_reader(spark, multiline).csv(pattern, schema)
    label_value = whole_number(col(label))
    row_id = col("row_id") if "row_id" in header_cols else monotonically_increasing_id()
    return records.select(
        row_id.alias("row_id"),
        label_value.alias("label"),
        *(
            (finite_or_null(col(name)) if dtype == "double" else col(name)).alias(name)
            for name, dtype in MODEL_INPUT_SCHEMA.items()
        ),
    ).withColumn(
        REJECT_REASON, when(col("label").isin(0, 1), None).otherwise("bad_label")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of one plain or compressed text file, with a ``line_no`` sort key."""
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("line")
    )
    return spark.read.text(path).select(sort_key, "value").toDF("line_no", "line_text")


def read_positional_csv(
    lines: DataFrame, field_indexes: Mapping[str, int]
) -> DataFrame:
    """Parse numbered CSV lines, skipping the header, and add a column per zero-based field index.

    ``fields`` holds all fields of the line. A line with too few fields gets a ``reject_reason``.
    """
    header_line_no = lines.agg(F.min("line_no")).scalar()
    records = with_column_evaluated_once(
        lines.filter(col("line_no") > header_line_no),
        "fields",
        split_csv_line(col("line_text")),
    )
    is_too_short = size("fields") <= max(field_indexes.values())
    return records.withColumns(
        {
            **{name: get("fields", index) for name, index in field_indexes.items()},
            REJECT_REASON: when(is_too_short, "short_line"),
        }
    )
