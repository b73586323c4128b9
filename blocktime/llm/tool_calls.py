"""Link, order and validate tool calls in chat logs, and serialise them as canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may list ``tool_calls``, each with an
``id``, the tool's ``name``, its ``arguments`` as JSON and the ids that it ``depends_on``. A message
with role ``tool`` is the result of the call referenced by ``tool_call_id``, wherever it was logged.

The canonical order is topological: messages stay in turn order, a message precedes its calls, a
call immediately precedes its result, and that result precedes the calls that depend on it. Only
calls within the same message can be reordered, so the topological sort runs per row. Rows are
linked with hash joins on the call id, so no conversation is ever collected into a single task.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    format_string,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from blocktime.llm.corpus import materialise_to_parquet
from blocktime.llm.json_arguments import (
    Schema,
    to_canonical_json,
    parse_arguments,
    require_supported_schema,
    find_schema_violations,
)
from blocktime.operators.ordering import partition_by_range, add_running_aggregates
from blocktime.schemas import to_ddl

TOOL_CALL_TYPE = (
    "struct<id: string, name: string, arguments: string, depends_on: array<string>>"
)

MESSAGE_COLUMNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "tool_calls": f"array<{TOOL_CALL_TYPE}>",
    "tool_call_id": "string",
}

EVENTS_PER_PART = 256
PART_JSON_TEMPLATE = '{"conv_id":%s,"events":[%s],"part":%s}'

# Event sort key: the turn, a hash that breaks ties between messages, and the index in the message.
_POSITION_TYPE = pa.struct(
    {"turn": pa.int64(), "tiebreak": pa.int64(), "step": pa.int32()}
)
_EVENTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "place": _POSITION_TYPE,
        "kind": pa.string(),
        "call_id": pa.string(),
        "needs": pa.list_(pa.string()),
        "json": pa.string(),
        "problems": pa.list_(pa.string()),
    }
)


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Link tool calls to their results and return one row per message, call and result.

    The output columns are ``conv_id, position, kind, call_id, json, problems``. ``tools`` maps each
    tool name to its argument schema. Invalid events are kept and flagged in ``problems`` with
    ``unknown_tool``, ``malformed_arguments``, ``invalid_arguments: <where>``, ``missing_result``,
    ``orphan_result``, ``duplicate_call``, ``duplicate_result``, ``unknown_dependency`` or
    ``cyclic_dependency``, which also covers a dependency on a later message.

    Identical rows are deduplicated, and messages in the same turn are ordered by content hash. Rows
    with a null ``conv_id`` form one conversation, a null turn sorts first, null text is treated as
    empty, and null call ids never match. The two tool columns are optional, and extra columns are
    ignored.
    """
    for schema in tools.values():
        require_supported_schema(schema)
    events = with_tiebreak(conform_message_schema(messages))
    events = events.mapInArrow(
        partial(_explode_messages, tools), from_arrow_schema(_EVENTS_SCHEMA)
    )
    events = materialise_to_parquet(
        events.withColumn("row", monotonically_increasing_id()), "events"
    )

    # Shuffle only the key columns for linking and ordering, then join the payload back at the end.
    grouped_events = events.groupBy("conv_id", "place", "kind", "call_id", "needs")
    linked = _link_results_to_calls(grouped_events.agg(F.min("row").alias("row")))
    sort_columns = ["anchor", "kind", "place"]
    partitioned = partition_by_range(linked, sort_columns, by=["conv_id"])
    positions = add_running_aggregates(
        partitioned, sort_columns, {"position": ("sum", lit(1))}
    )
    return events.join(positions.select("row", "position", "faults"), "row").select(
        *("conv_id", "position", "kind", "call_id", "json"),
        array_union("problems", "faults").alias("problems"),
    )


def serialise_conversations(
    events: DataFrame, events_per_part: int = EVENTS_PER_PART
) -> DataFrame:
    """Serialise linked events as canonical JSON, with one row per conversation part.

    The output columns are ``conv_id, part, n_events, n_calls, problems, json``. Each conversation
    is split into parts of at most ``events_per_part`` events, numbered from 0.
    """
    part = expr(f"(position - 1) DIV {int(events_per_part)}").alias("part")
    sorted_events = sort_array(collect_list(struct("position", "json")))["json"]
    part_json = format_string(
        PART_JSON_TEMPLATE, "conv_id", array_join(sorted_events, ","), "part"
    )
    return (
        events.select("conv_id", part, "position", "kind", "json", "problems")
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_events"),
            count_if(col("kind") == "call").alias("n_calls"),
            sort_array(array_distinct(flatten(collect_set("problems")))).alias(
                "problems"
            ),
            part_json.alias("json"),
        )
    )


def topological_order(dependencies: Sequence[set[int]]) -> list[int]:
    """Return the lexicographically smallest topological order, omitting nodes blocked by cycles."""
    in_degree = [len(deps) for deps in dependencies]
    dependents = [[] for _ in dependencies]
    for node, deps in enumerate(dependencies):
        for dependency in deps:
            dependents[dependency].append(node)
    order = []
    ready = [node for node, count in enumerate(in_degree) if not count]
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order


def conform_message_schema(messages: DataFrame) -> DataFrame:
    """Select and cast to ``MESSAGE_COLUMNS``, filling missing tool columns with nulls."""
    for name in ("tool_calls", "tool_call_id"):
        if name not in messages.columns:
            messages = messages.withColumn(name, lit(None).cast(MESSAGE_COLUMNS[name]))
    return messages.to(StructType.fromDDL(to_ddl(MESSAGE_COLUMNS)))


def with_tiebreak(messages: DataFrame) -> DataFrame:
    """Add a ``tiebreak`` content hash that orders schema-conformed messages within a turn."""
    return messages.withColumn("tiebreak", xxhash64(to_json(struct("*"))))


def message_to_events(message: dict, tools: Mapping[str, Schema]) -> list[dict]:
    """Return the message or result event, followed by its validated calls in topological order."""
    return [_build_message_event(message), *_build_call_events(message, tools)]


def _link_results_to_calls(events: DataFrame) -> DataFrame:
    """Add the ``anchor`` sort key (for a result, its call's ``place``) and any link ``faults``."""
    place = col("place")
    is_call = expr("kind = 'call'")
    is_result = expr("kind = 'result'")
    keyed_events = events.where("call_id IS NOT NULL").withColumn(
        "identifier", _scoped_join_key("call_id")
    )
    # One row per join key, even if an id is reused: the position of its first call and result.
    call_index = keyed_events.groupBy("identifier").agg(
        F.min(when(is_call, place)).alias("call"),
        F.min(when(is_result, place)).alias("result"),
    )
    call_index = materialise_to_parquet(call_index, "ledger").hint("shuffle_hash")
    linked = (
        keyed_events.join(call_index, "identifier", "left")
        .unionByName(events.where("call_id IS NULL"), allowMissingColumns=True)
        .join(_find_unmet_dependencies(events, call_index), "row", "left")
    )
    error_conditions = {
        "missing_result": is_call & col("result").isNull(),
        "orphan_result": is_result & col("call").isNull(),
        "duplicate_call": is_call & (place != col("call")),
        "duplicate_result": is_result & (place != col("result")),
        "unknown_dependency": col("needs_unknown"),
        "cyclic_dependency": col("needs_later"),
    }
    errors = array_compact(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    anchor = coalesce(when(is_result, col("call")), place).alias("anchor")
    return linked.select(
        "row", "conv_id", anchor, "kind", "place", errors.alias("faults")
    )


def _scoped_join_key(id_column: str) -> Column:
    """Build a per-conversation join key. Unlike bare columns, struct fields match on nulls."""
    return struct("conv_id", col(id_column).alias("id"))


def _find_unmet_dependencies(events: DataFrame, call_index: DataFrame) -> DataFrame:
    """Return the calls that depend on an unknown call or on a call in a later message."""
    dependencies = events.select(
        "row", "conv_id", "place", explode("needs").alias("needed")
    )
    dependencies = dependencies.withColumn(
        "identifier", _scoped_join_key("needed")
    ).join(call_index, "identifier", "left")
    is_unknown = col("call").isNull()
    is_later = col("call") > col("place")
    return (
        dependencies.where(is_unknown | is_later)
        .groupBy("row")
        .agg(
            bool_or(is_unknown).alias("needs_unknown"),
            bool_or(is_later).alias("needs_later"),
        )
    )


def _explode_messages(
    tools: Mapping[str, Schema], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        events = []
        for message in batch.to_pylist():
            for step, event in enumerate(message_to_events(message, tools)):
                sort_key = message["turn"], message["tiebreak"], step
                events.append(
                    event | {"conv_id": message["conv_id"], "place": sort_key}
                )
        yield pa.RecordBatch.from_pylist(events, _EVENTS_SCHEMA)


def _build_message_event(message: dict) -> dict:
    if message["role"] == "tool":
        body = {"type": "result", "id": message["tool_call_id"]}
    else:
        body = {"type": "message", "role": message["role"]}
    event_json = to_canonical_json(body | {"content": message["text"] or ""})
    return {
        "kind": body["type"],
        "call_id": body.get("id"),
        "json": event_json,
        "problems": [],
    }


def _build_call_events(message: dict, tools: Mapping[str, Schema]) -> Iterator[dict]:
    calls = [call for call in message["tool_calls"] or () if call is not None]
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    dependencies = [set(call["depends_on"] or ()) - {None} for call in calls]
    order = topological_order(
        [
            {index_by_id[call_id] for call_id in deps & index_by_id.keys()}
            for deps in dependencies
        ]
    )
    blocked = set(range(len(calls))) - set(order)
    for index in [*order, *sorted(blocked)]:
        call, problems = calls[index], ["cyclic_dependency"] if index in blocked else []
        body = {"type": "call", "id": call["id"], "name": call["name"]}
        arguments = parse_arguments(call["arguments"])
        if call["name"] not in tools:
            problems.append("unknown_tool")
        if arguments is None:
            problems.append("malformed_arguments")
            body["raw_arguments"] = call["arguments"]
        else:
            violations = find_schema_violations(
                arguments, tools.get(call["name"], True)
            )
            problems.extend(
                f"invalid_arguments: {violation}" for violation in violations
            )
            body["arguments"] = arguments
        yield {
            "kind": "call",
            "call_id": call["id"],
            "needs": [
                call_id
                for call_id in sorted(dependencies[index])
                if call_id not in index_by_id
            ],
            "json": to_canonical_json(body),
            "problems": problems,
        }
