"""Flight event storage: JSON lines partitioned by event type, and a time-ordered Parquet table."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trunc

from blocktime.domain import REJECT_REASON
from blocktime.functions.clocks import utc_date
from blocktime.functions.json_values import to_json_payload
from blocktime.operators.events import event_stage, mask_future_fields
from blocktime.operators.ordering import add_row_numbers
from blocktime.schemas import FLIGHT_EVENT_SCHEMA, to_ddl, uppercase_column_names
from blocktime.sinks.files import safe_overwrite_writer, write_compact_parquet
from blocktime.sinks.quarantine import QUARANTINED

DESTINATION_COL = "destination"


def events_to_json_lines(events: DataFrame) -> DataFrame:
    """Serialize each row of :func:`~blocktime.operators.events.build_events_with_rejects` as JSON.

    The ``destination`` column is the event type, or ``quarantined`` for a rejected flight.
    """
    event_json = to_json_payload(events.drop(REJECT_REASON, "rejection").columns)
    return events.select(
        coalesce("rejection", event_json).alias("value"),
        coalesce("event_type", lit(QUARANTINED)).alias(DESTINATION_COL),
    )


def write_event_files(events: DataFrame, path: str) -> None:
    """Write events and rejected flights as sharded JSON lines, partitioned by destination."""
    safe_overwrite_writer(events_to_json_lines(events), path).partitionBy(
        DESTINATION_COL
    ).text(path)


def read_event_files(
    spark: SparkSession, path: str, extra_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read events of all types, including any extra columns passed through from the flights."""
    columns = {**(extra_columns or {}), **FLIGHT_EVENT_SCHEMA}
    schema = to_ddl({**uppercase_column_names(columns), DESTINATION_COL: "string"})
    # Spark's default timestamp parser handles this format and is faster than an explicit pattern.
    records = (
        spark.read.schema(schema).options(timeZone="UTC", mode="FAILFAST").json(path)
    )
    return (
        records.filter(col(DESTINATION_COL) != QUARANTINED)
        .drop(DESTINATION_COL)
        .toDF(*columns)
    )


def write_event_table(
    events: DataFrame,
    path: str,
    key_col: str = "flight_id",
    masks: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Number events in time order as ``event_no``, write them in that order and read them back.

    The table is partitioned by UTC month. Files in a partition cover non-overlapping time ranges,
    so Parquet statistics enable data skipping. The fields in ``masks`` are masked only after the
    shuffle, so that a flight's near-identical events compress to about one row of shuffle data.
    """
    sort_cols = ["event_time", key_col, event_stage(col("event_type"))]
    sorted_events = (
        mask_future_fields(add_row_numbers(events, sort_cols, "event_no"), masks or {})
        .withColumn("event_date", utc_date(col("event_time")))
        .withColumn("event_month", trunc("event_date", "month"))
        .sortWithinPartitions("event_month", "event_no")
    )
    return write_compact_parquet(
        sorted_events, path, "event_month", rising=["event_time"]
    )


def filter_events_between(
    events: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter an event table to the time range ``[start, end)``. None leaves that end unbounded."""
    if any(bound is not None and bound.tzinfo is None for bound in (start, end)):
        raise ValueError("start and end must carry a time zone")
    month_col, date_col, time_col = map(
        col, ("event_month", "event_date", "event_time")
    )
    if start is not None:
        start_date = start.astimezone(UTC).date()
        events = events.filter(
            (month_col >= start_date.replace(day=1))
            & (date_col >= start_date)
            & (time_col >= start)
        )
    if end is not None:
        end_date = end.astimezone(UTC).date()
        events = events.filter(
            (month_col <= end_date) & (date_col <= end_date) & (time_col < end)
        )
    return events
