"""Convert flights with UTC timestamps into the events a live feed would have emitted."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode_outer, when

from blocktime.domain import (
    EVENT_TIME_COLUMNS,
    EVENT_TYPES,
    MASKED_FIELDS,
    REJECT_REASON,
)
from blocktime.functions.categories import index_vocabulary
from blocktime.functions.json_values import to_json_payload
from blocktime.functions.literals import array_literal
from blocktime.operators.flight_times import validate_flights, convert_times_to_utc
from blocktime.operators.frames import split_generated_code


def event_stage(event_type: Column) -> Column:
    """Return the event's lifecycle stage, from 0 for ``departed`` to 2 for ``arrived``."""
    return index_vocabulary(event_type, EVENT_TYPES)


def expand_events(flights: DataFrame) -> DataFrame:
    """Explode flights into one row per timestamped event, adding ``event_type`` and ``event_time``.

    A flight with a ``reject_reason`` produces no events. It passes through as a single row with a
    null type, so that a sink can quarantine it in the same pass.
    """
    event_types = array_literal(EVENT_TYPES, "string")
    if REJECT_REASON in flights.columns:
        event_types = when(col(REJECT_REASON).isNull(), event_types)
    event_type = col("event_type")
    event_times = [
        when(event_type == name, col(time_col))
        for name, time_col in EVENT_TIME_COLUMNS.items()
    ]
    return (
        flights.withColumn("event_type", explode_outer(event_types))
        .withColumn("event_time", coalesce(*event_times))
        .filter("event_time IS NOT NULL OR event_type IS NULL")
    )


def mask_future_fields(
    events: DataFrame, masks: Mapping[str, Sequence[str]] = MASKED_FIELDS
) -> DataFrame:
    """Null out the masked fields for each event type. Fields not in ``events`` are ignored."""
    event_type = col("event_type")
    masked_cols = {}
    for name in events.columns:
        masked_types = [
            type_name for type_name, fields in masks.items() if name in fields
        ]
        if masked_types:
            masked_cols[name] = when(~event_type.isin(masked_types), col(name))
    return events.withColumns(masked_cols)


def build_events_with_rejects(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Build masked UTC events from raw flights, plus one row per rejected flight.

    Rejected rows store their original values and reject reason as JSON in ``rejection``.
    """
    source_cols = [name for name in flights.columns if name != REJECT_REASON]
    rejection = when(
        col(REJECT_REASON).isNotNull(), to_json_payload([*source_cols, REJECT_REASON])
    )
    validated = validate_flights(split_generated_code(flights), airports)
    validated = split_generated_code(validated.withColumn("rejection", rejection))
    return mask_future_fields(expand_events(convert_times_to_utc(validated)))
