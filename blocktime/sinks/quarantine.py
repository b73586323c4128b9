"""Parquet sink that stores rejected rows alongside accepted rows.

Readers and validators set a ``reject_reason`` on invalid rows instead of dropping them. A single
write then routes every row to ``outcome=accepted`` or ``outcome=quarantined``. The input is read
once, nothing is cached, and the two partitions together always contain every input row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from blocktime.domain import REJECT_REASON
from blocktime.sinks.files import write_parquet

OUTCOME_COL = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
OUTCOMES = (ACCEPTED, QUARANTINED)


def with_outcome(validated_df: DataFrame) -> DataFrame:
    """Add the ``outcome`` partition column."""
    outcome = when(col(REJECT_REASON).isNull(), ACCEPTED).otherwise(QUARANTINED)
    return validated_df.withColumn(OUTCOME_COL, outcome)


def write_with_quarantine(validated_df: DataFrame, path: str) -> DataFrame:
    """Write accepted and rejected rows to separate partitions, then read back and return both."""
    return write_parquet(with_outcome(validated_df), path, OUTCOME_COL)


def read_with_quarantine(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read this sink's output with the given schema, plus ``reject_reason`` and ``outcome``."""
    full_schema = (
        StructType.fromDDL(schema)
        .add(REJECT_REASON, "string")
        .add(OUTCOME_COL, "string")
    )
    return spark.read.schema(full_schema).parquet(path).select(*full_schema.names)


def filter_accepted(output_df: DataFrame) -> DataFrame:
    """Return the accepted rows, scanning only their partition."""
    return output_df.filter(col(OUTCOME_COL) == ACCEPTED).drop(
        OUTCOME_COL, REJECT_REASON
    )


def filter_quarantined(output_df: DataFrame) -> DataFrame:
    """Return the quarantined rows with their ``reject_reason``, scanning only their partition."""
    return output_df.filter(col(OUTCOME_COL) == QUARANTINED).drop(OUTCOME_COL)
