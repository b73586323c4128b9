"""Matching of recommendations issued at wheels-off to the subsequent arrival events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from blocktime.domain import ONTIME_MINUTES
from blocktime.functions.clocks import SECONDS_PER_DAY
from blocktime.operators.ordering import partition_by_range, add_running_aggregates


def match_arrivals(
    messages: DataFrame, within_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return each recommendation with its flight's ``arr_delay`` and an ``outcome``.

    ``messages`` contains recommendations (with ``cancel_meeting``) and arrivals (with
    ``arr_delay``). An arrival matches if it has the same ``flight_id`` and occurred at most
    ``within_seconds`` later; if several match, the last one received is used. The outcome is
    ``right``, ``wrong`` or ``no_arrival``.

    A range join would pair every recommendation for a flight with every arrival. Instead, time is
    bucketed into periods of ``within_seconds``, so each match window spans the end of one period
    and the start of the next. A running maximum backwards over the first period and forwards over
    the second finds the matching arrival.
    """
    period_micros = within_seconds * 1_000_000
    is_recommendation = col("cancel_meeting").isNotNull()
    offset = pmod(unix_micros("notify_time"), lit(period_micros))
    period_start = unix_micros("notify_time") - offset

    def build_sweep_key(forwards: bool, start: Column, position: Column) -> Column:
        fields = (
            lit(forwards).alias("forwards"),
            start.alias("period"),
            position.alias("position"),
        )
        return struct(*fields)

    sweep_keys = array(
        build_sweep_key(False, period_start, -offset),
        build_sweep_key(
            True,
            period_start + when(is_recommendation, period_micros).otherwise(0),
            offset,
        ),
    )
    events_df = messages.filter(
        is_recommendation | col("notify_time").isNotNull()
    ).select(
        "message_id",
        "flight_id",
        "cancel_meeting",
        is_recommendation.alias("is_advice"),
        when(
            ~is_recommendation, struct("received_at", "message_id", "arr_delay")
        ).alias("arrival"),
        inline(sweep_keys),
    )
    # On equal positions, arrivals sort before recommendations, making both bounds inclusive.
    order_by = ["position", "is_advice", "message_id"]
    partitioned_df = partition_by_range(
        events_df, order_by, by=["flight_id", "forwards", "period"]
    )
    is_late = col("arr_delay") >= ONTIME_MINUTES
    outcome = when(is_late.isNull(), "no_arrival").when(
        is_late == col("cancel_meeting"), "right"
    )
    return (
        add_running_aggregates(
            partitioned_df, order_by, {"winner": ("max", col("arrival"))}
        )
        .filter("is_advice")
        .groupBy("message_id", "flight_id", "cancel_meeting")
        .agg(F.max("winner")["arr_delay"].alias("arr_delay"))
        .withColumn("outcome", outcome.otherwise("wrong"))
    )
