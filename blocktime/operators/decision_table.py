"""Fit and apply the decision table of delay thresholds for cancelling a meeting.

Flights are banded by distance quintile and binned by minute of departure delay. Each band's
threshold is the minute whose observed on-time rate is closest to the target.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    when,
)

from blocktime.domain import CANCEL_THRESHOLD
from blocktime.operators.frames import broadcast_if_small
from blocktime.operators.ordering import (
    get_closest_per_group,
    partition_by_range,
    add_running_aggregates,
)
from blocktime.operators.populations import get_training_flights
from blocktime.operators.quantiles import (
    QUINTILE_PERCENTILES,
    DEFAULT_RELATIVE_ERROR,
    exact_quantiles,
    approx_quantiles,
)

# Candidate departure delay thresholds, in whole minutes.
DELAY_MINUTES = range(10, 19)

DECISION_TABLE_SCHEMA = {
    "dist_thresh": "double",
    "dist_upper": "double",
    "delay_thresh": "double",
    "flights": "bigint",
    "frac_ontime": "double",
    "score": "double",
}

# A fitted table has at most five bands. Tables above this row limit are rejected as invalid input.
MAX_BANDS = 1000


def _is_candidate_delay() -> Column:
    delay = col("dep_delay")
    return (delay >= DELAY_MINUTES.start) & (delay < DELAY_MINUTES.stop)


def count_by_distance(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate labelled flights into the counts needed to fit an exact decision table.

    Returns ``flights`` and ``ontime`` per distance and whole minute of ``dep_delay``. Delays
    outside the candidate threshold range are grouped under null. Supports streaming input.
    """
    delay_minute = when(_is_candidate_delay(), floor("dep_delay").cast("double"))
    return (
        labelled.filter("distance IS NOT NULL")
        .groupBy(*by, "distance", delay_minute.alias("dep_delay"))
        .agg(count("*").alias("flights"), F.sum("ontime").alias("ontime"))
    )


def compute_ontime_rate_grid(
    counts: DataFrame,
    edges: Sequence[float | Column | None],
    by: Sequence[str] = (),
    open_last_band: bool = False,
) -> DataFrame:
    """Compute the on-time rate for each non-empty (distance band, delay minute) cell.

    Each input row holds a total count in ``flights`` and an on-time count in ``ontime``. Bands
    include their lower edge and exclude the next higher one. Distances at or above the last edge
    are dropped, unless ``open_last_band`` assigns them to a band with a null ``dist_upper``.
    """
    distance = col("distance")
    bounds = [lit(edge).cast("double") for edge in edges]
    lower = greatest(*(when(edge <= distance, edge) for edge in bounds))
    upper = least(*(when(edge > distance, edge) for edge in bounds))
    in_range = distance >= least(*bounds)
    if not open_last_band:
        in_range &= distance < greatest(*bounds)
    return (
        counts.filter(in_range & _is_candidate_delay())
        .groupBy(
            *by,
            lower.alias("dist_thresh"),
            upper.alias("dist_upper"),
            floor("dep_delay").cast("double").alias("delay_thresh"),
        )
        .agg(F.sum("flights").alias("flights"), F.sum("ontime").alias("ontime"))
        .withColumn("frac_ontime", col("ontime") / col("flights"))
    )


def compute_exact_rate_grid(
    counts: DataFrame, by: Sequence[str] = (), open_last_band: bool = False
) -> DataFrame:
    """Compute the rate grid with exact quintile edges from :func:`count_by_distance` output.

    The counts are checkpointed and reused for both the edges and the cells, so flights are
    scanned once. With ``by``, edges are computed separately for each non-null group.
    """
    partitioned = partition_by_range(counts, ["distance"], by)
    edge_cols = [f"edge_{percentile}" for percentile in QUINTILE_PERCENTILES]
    quantiles = exact_quantiles(col("distance"), "reached", QUINTILE_PERCENTILES)
    edges = (
        add_running_aggregates(
            partitioned, ["distance"], {"reached": ("sum", col("flights"))}
        )
        .groupBy(*by)
        .agg(*(quantile.alias(name) for name, quantile in zip(edge_cols, quantiles)))
    )
    if not by:
        return compute_ontime_rate_grid(partitioned, edges.first(), by, open_last_band)
    with_edges = partitioned.join(broadcast_if_small(edges), list(by))
    return compute_ontime_rate_grid(
        with_edges, [col(name) for name in edge_cols], by, open_last_band
    )


def choose_thresholds(
    grid: DataFrame, by: Sequence[str] = (), target: float = CANCEL_THRESHOLD
) -> DataFrame:
    """Select the cell in each band whose on-time rate is closest to ``target``.

    Ties are broken by the lowest delay.
    """
    closest = get_closest_per_group(
        grid, [*by, "dist_thresh"], "frac_ontime", target, "delay_thresh"
    )
    return closest.select(*by, *DECISION_TABLE_SCHEMA)


def fit_decision_table(
    flights: DataFrame,
    traindays: DataFrame,
    target: float = CANCEL_THRESHOLD,
    rel_err: float = DEFAULT_RELATIVE_ERROR,
    open_last_band: bool = False,
) -> DataFrame:
    """Fit the table in two passes: approximate the distance quintiles, then aggregate the cells.

    ``band`` is a 1-based index. Bands with no cells produce no row but still use up an index.
    """
    labelled = get_training_flights(flights, traindays)
    edges = labelled.agg(
        *approx_quantiles(col("distance"), QUINTILE_PERCENTILES, rel_err)
    ).first()
    grid = compute_ontime_rate_grid(
        labelled.withColumn("flights", lit(1)), edges, (), open_last_band
    )
    distinct_edges = array_distinct(
        array(*(lit(edge).cast("double") for edge in edges))
    )
    band = array_position(distinct_edges, col("dist_thresh")).cast("int")
    return choose_thresholds(grid, target=target).select(
        band.alias("band"), *DECISION_TABLE_SCHEMA
    )


def fit_exact_decision_table(
    flights: DataFrame,
    traindays: DataFrame,
    target: float = CANCEL_THRESHOLD,
    by: Sequence[str] = (),
    open_last_band: bool = False,
) -> DataFrame:
    """Fit a deterministic decision table, or one per ``by`` group, in a single pass."""
    counts = count_by_distance(get_training_flights(flights, traindays), by)
    return choose_thresholds(
        compute_exact_rate_grid(counts, by, open_last_band), by, target
    )


def apply_decision_table(flights: DataFrame, table: DataFrame) -> DataFrame:
    """Add each flight's band and ``cancel_meeting``, true if its delay exceeds the threshold.

    Flights outside all bands get nulls. The bands are inlined as a CASE expression to avoid a
    join. Raises ``ValueError`` if any bands overlap.
    """
    distance = col("distance")
    dist_thresh = delay_thresh = lit(None).cast("double")
    cases = [
        ((distance >= lower) & (distance < upper), lower, delay)
        for lower, upper, delay in _collect_validated_bands(table)
    ]
    if cases:
        dist_thresh = coalesce(*(when(in_band, lower) for in_band, lower, _ in cases))
        delay_thresh = coalesce(*(when(in_band, delay) for in_band, _, delay in cases))
    banded = flights.withColumns(
        {"dist_thresh": dist_thresh, "delay_thresh": delay_thresh}
    )
    return banded.withColumn("cancel_meeting", col("dep_delay") > col("delay_thresh"))


def apply_decision_tables(
    flights: DataFrame, tables: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Like :func:`apply_decision_table`, but with a separate fitted table per ``by`` group.

    The join is keyed on the group, so each flight is compared with at most five bands.
    """
    join_keys = [col(name).alias(f"table_{name}") for name in by]
    bands = tables.select(*join_keys, "dist_thresh", "dist_upper", "delay_thresh")
    join_conditions = [
        *(col(name) == col(f"table_{name}") for name in by),
        expr(
            "distance >= dist_thresh AND (dist_upper IS NULL OR distance < dist_upper)"
        ),
    ]
    return (
        flights.join(broadcast_if_small(bands), join_conditions, "left")
        .select(*flights.columns, "dist_thresh", "delay_thresh")
        .withColumn("cancel_meeting", col("dep_delay") > col("delay_thresh"))
    )


def _collect_validated_bands(table: DataFrame) -> list[tuple[float, float, float]]:
    rows = table.select("dist_thresh", "dist_upper", "delay_thresh").take(MAX_BANDS + 1)
    if len(rows) > MAX_BANDS:
        raise ValueError(f"a decision table has at most {MAX_BANDS} bands")
    if any(lower is None or delay is None for lower, _, delay in rows):
        raise ValueError("every band needs a dist_thresh and a delay_thresh")
    bands = sorted(
        (lower, math.inf if upper is None else upper, delay)
        for lower, upper, delay in rows
    )
    for (lower, upper, _), (next_lower, _, _) in pairwise(bands):
        if next_lower < upper:
            raise ValueError(
                f"the bands that start at {lower} and {next_lower} miles overlap"
            )
    return bands
