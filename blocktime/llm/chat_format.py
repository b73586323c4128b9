"""Convert chat logs to canonical JSON, with a single shuffle for all but very large conversations.

Conversation sizes are computed first. A conversation that fits in one task is shuffled there once,
and its calls and results are matched by call ID in an in-memory hash table. A larger one stays
distributed and uses the shuffled hash joins in :mod:`blocktime.llm.tool_calls`. Both paths produce
the same result.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct
from pyspark.sql.pandas.types import from_arrow_schema

from blocktime.llm.arrays import CHUNK_BYTES
from blocktime.llm.corpus import MAX_BROADCAST_BYTES
from blocktime.llm.json_arguments import (
    Schema,
    to_canonical_json,
    require_supported_schema,
)
from blocktime.llm.tool_calls import (
    EVENTS_PER_PART,
    PART_JSON_TEMPLATE,
    conform_message_schema,
    message_to_events,
    link_tool_calls,
    serialise_conversations,
    with_tiebreak,
)
from blocktime.operators.frames import broadcast_if_small
from blocktime.sources.unzip import to_record_batches

MAX_COLLECT_BYTES = 2 * 1024 * 1024

_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_events": pa.int64(),
        "n_calls": pa.int64(),
        "problems": pa.list_(pa.string()),
        "json": pa.string(),
    }
)


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    events_per_part: int = EVENTS_PER_PART,
    max_collect_bytes: int = MAX_COLLECT_BYTES,
) -> DataFrame:
    """Return the same rows as ``link_tool_calls`` followed by ``serialise_conversations``.

    Nulls, ties, duplicate rows and extra columns are handled as in those functions, and empty input
    gives empty output. A conversation whose messages total more than ``max_collect_bytes`` is never
    collected into a single task.
    """
    for schema in tools.values():
        require_supported_schema(schema)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        message_rows = (message for batch in batches for message in batch.to_pylist())
        parts = (
            _serialise_part(conv_id, part_number, events)
            for conv_id, conv_messages in groupby(message_rows, itemgetter("conv_id"))
            for part_number, events in enumerate(
                batched(
                    _link_conversation_events(conv_messages, tools), events_per_part
                )
            )
        )
        return to_record_batches(parts, _PARTS_SCHEMA, CHUNK_BYTES)

    messages = conform_message_schema(messages)
    size = F.sum(octet_length(struct(*messages.columns).cast("string"))).alias("size")
    conv_sizes = messages.groupBy(col("conv_id").alias("large_id")).agg(size)
    large_convs = broadcast_if_small(
        conv_sizes.where(col("size") > max_collect_bytes), MAX_BROADCAST_BYTES
    )
    is_large = col("conv_id").eqNullSafe(col("large_id"))

    small_conv_messages = with_tiebreak(
        messages.join(large_convs, is_large, "anti").repartition("conv_id")
    )
    small_conv_messages = small_conv_messages.sortWithinPartitions(
        "conv_id", "turn", "tiebreak"
    )
    parts = small_conv_messages.mapInArrow(
        format_partition, from_arrow_schema(_PARTS_SCHEMA)
    )
    if large_convs.isEmpty():
        return parts
    events = link_tool_calls(messages.join(large_convs, is_large, "semi"), tools)
    return parts.unionByName(serialise_conversations(events, events_per_part))


def _link_conversation_events(
    messages: Iterable[dict], tools: Mapping[str, Schema]
) -> list[dict]:
    """Return a conversation's validated events in canonical order, given messages sorted by turn."""
    unique_messages = {
        (message["turn"], message["tiebreak"]): message for message in messages
    }
    events = [
        event
        for message in unique_messages.values()
        for event in message_to_events(message, tools)
    ]
    call_positions, result_positions = {}, {}
    for position, event in enumerate(events):
        if event["call_id"] is not None:
            (
                call_positions if event["kind"] == "call" else result_positions
            ).setdefault(event["call_id"], position)

    for position, event in enumerate(events):
        call_id, sort_position, checks = event["call_id"], position, {}
        if event["kind"] == "call":
            checks = {
                "missing_result": call_id not in result_positions,
                "duplicate_call": call_positions.get(call_id, position) != position,
                "unknown_dependency": any(
                    dep not in call_positions for dep in event["needs"]
                ),
                "cyclic_dependency": any(
                    call_positions.get(dep, position) > position
                    for dep in event["needs"]
                ),
            }
        elif event["kind"] == "result":
            sort_position = call_positions.get(call_id, position)
            checks = {
                "orphan_result": call_id not in call_positions,
                "duplicate_result": result_positions.get(call_id, position) != position,
            }
        event["problems"] += [name for name, failed in checks.items() if failed]
        event["order"] = sort_position, event["kind"], position
    return sorted(events, key=itemgetter("order"))


def _serialise_part(
    conv_id: int | None, number: int, events: tuple[dict, ...]
) -> tuple:
    n_calls = sum(event["kind"] == "call" for event in events)
    problems = sorted({problem for event in events for problem in event["problems"]})
    part_json = PART_JSON_TEMPLATE % (
        to_canonical_json(conv_id),
        ",".join(map(itemgetter("json"), events)),
        number,
    )
    return conv_id, number, len(events), n_calls, problems, part_json
