"""Tests for tool-call processing. All chat messages and tools are synthetic."""

import json

import pytest

from blocktime.llm.json_arguments import (
    to_canonical_json,
    parse_arguments,
    require_supported_schema,
    find_schema_violations,
)
from blocktime.llm.tool_calls import (
    MESSAGE_COLUMNS,
    link_tool_calls,
    serialise_conversations,
)
from blocktime.operators.frames import create_local_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import collect_records, rows

ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "terms": {
            "type": "array",
            "items": {"type": "integer", "minimum": 0},
            "minItems": 1,
        },
        "mode": {"anyOf": [{"enum": [1, "exact"]}, {"type": "null"}]},
    },
    "required": ["terms"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"add": ADD_TOOL_SCHEMA, "ping": True}


def make_tool_call(call_id, *depends_on, name="ping", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def assistant_message(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", "working", list(calls), None


def tool_message(turn, call_id, text="done", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def make_chat_df(spark, messages):
    schema = ", ".join(f"{name} {dtype}" for name, dtype in MESSAGE_COLUMNS.items())
    return with_conflicting_columns(
        create_local_dataframe(spark, messages, schema), "kind", "json", "position"
    )


def collect_linked_events(spark, messages):
    events = link_tool_calls(make_chat_df(spark, messages), TOOL_SCHEMAS)
    return [event[2:] for event in rows(events.drop("json"))]


def test_calls_are_ordered_after_their_dependency_results(spark):
    messages = [
        tool_message(0, "c"),
        assistant_message(
            1,
            make_tool_call("c", "a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("a"),
        ),
        (1, 2, "user", "thanks", None, None),
        assistant_message(3, make_tool_call("d", "c")),
        *(tool_message(9, call_id) for call_id in "dba"),
    ]
    pairs = {
        call_id: [("call", call_id, []), ("result", call_id, [])] for call_id in "abcd"
    }
    message = [("message", None, [])]
    expected = (
        message + pairs["a"] + pairs["b"] + pairs["c"] + message + message + pairs["d"]
    )
    assert collect_linked_events(spark, messages) == expected


def test_reports_all_errors_without_dropping_events(spark):
    messages = [
        assistant_message(
            0,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "nowhere"),
            make_tool_call("d", "e"),
        ),
        assistant_message(
            1,
            make_tool_call("e", name="nope"),
            make_tool_call("f", arguments="{"),
            make_tool_call("g", name="add"),
            make_tool_call("h"),
        ),
        assistant_message(2, make_tool_call("a")),
        *(tool_message(3, call_id) for call_id in "abcdefg"),
        tool_message(4, "g", "again"),
        tool_message(5, "h", conv_id=2),
    ]
    events = collect_linked_events(spark, messages)
    assert len(events) == len(messages) + 9
    assert [event for event in events if event[2]] == [
        ("call", "c", ["unknown_dependency"]),
        ("call", "d", ["cyclic_dependency"]),
        ("call", "a", ["cyclic_dependency"]),
        ("call", "b", ["cyclic_dependency"]),
        ("call", "e", ["unknown_tool"]),
        ("call", "f", ["malformed_arguments"]),
        ("call", "g", ["invalid_arguments: $.terms required"]),
        ("result", "g", ["duplicate_result"]),
        ("call", "h", ["missing_result"]),
        ("call", "a", ["duplicate_call"]),
        ("result", "h", ["orphan_result"]),
    ]


def test_handles_nulls_and_duplicate_rows(spark):
    message = assistant_message(
        None, make_tool_call("a"), None, dict.fromkeys(make_tool_call("")), conv_id=None
    )
    messages = [
        message,
        message,
        tool_message(1, "a", None, None),
        tool_message(2, None, conv_id=None),
    ]
    assert collect_linked_events(
        spark, [*messages, (None, 3, None, None, None, None)]
    ) == [
        ("message", None, []),
        ("call", "a", []),
        ("result", "a", []),
        ("call", None, ["unknown_tool", "missing_result"]),
        ("result", None, ["orphan_result"]),
        ("message", None, []),
    ]


def test_equivalent_conversations_serialise_to_same_canonical_json(spark):
    arguments_by_conv = {
        1: '{"terms": [1.0, 2e1], "mode": "\\u0065xact"}',
        None: '{"mode":"exact","terms":[1,20]}',
    }
    messages = [
        assistant_message(0, make_tool_call("a", name="add", arguments=text), conv_id=n)
        for n, text in arguments_by_conv.items()
    ]
    messages += [tool_message(1, "a", 'é "21"\n', conv_id=n) for n in arguments_by_conv]
    parts = collect_records(
        serialise_conversations(
            link_tool_calls(make_chat_df(spark, messages), TOOL_SCHEMAS)
        )
    )
    events_json = (
        '{"content":"working","role":"assistant","type":"message"},'
        '{"arguments":{"mode":"exact","terms":[1,20]},"id":"a","name":"add","type":"call"},'
        '{"content":"é \\"21\\"\\n","id":"a","type":"result"}'
    )
    assert sorted(part["json"] for part in parts) == [
        f'{{"conv_id":{conv_id},"events":[{events_json}],"part":0}}'
        for conv_id in ("1", "null")
    ]
    assert all(
        to_canonical_json(json.loads(part["json"])) == part["json"] for part in parts
    )


def test_large_conversation_is_split_into_ordered_parts(spark, many_partitions):
    texts = [str(n) for n in range(2000)] + ["long " * 300_000]
    turns = [(7, n, "user", text) for n, text in enumerate(texts)]
    messages = create_local_dataframe(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    parts = rows(
        serialise_conversations(link_tool_calls(messages, {}), 300).select(
            "part", "json"
        )
    )
    assert len(parts) == 7
    assert [
        event["content"] for _, text in parts for event in json.loads(text)["events"]
    ] == texts


def test_message_order_within_turn_is_independent_of_input_order(spark):
    messages = [(1, 0, "user", str(n), None, None) for n in range(20)]
    first, second = (
        rows(link_tool_calls(make_chat_df(spark, ordering), {}))
        for ordering in (messages, messages[::-1])
    )
    assert first == second and len(first) == 20


def test_empty_input_returns_no_rows(spark):
    assert (
        serialise_conversations(
            link_tool_calls(make_chat_df(spark, []), TOOL_SCHEMAS)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "text",
    [
        "[]",
        "1",
        '{"a":1,"a":2}',
        '{"a":NaN}',
        '{"a":1e999}',
        '{"a":"\\ud800"}',
        "{} {}",
    ],
)
def test_arguments_must_be_one_strict_json_object(text):
    assert parse_arguments(text) is None


def test_excessively_nested_arguments_are_malformed():
    assert parse_arguments('{"a":' + "[" * 100_000 + "]" * 100_000 + "}") is None


def test_schema_violations_report_json_path_and_constraint():
    assert (
        list(find_schema_violations({"terms": [0, 5], "mode": None}, ADD_TOOL_SCHEMA))
        == []
    )
    assert list(
        find_schema_violations({"terms": [], "mode": True}, ADD_TOOL_SCHEMA)
    ) == ["$.mode anyOf", "$.terms minItems"]
    assert list(
        find_schema_violations({"terms": [-1, True, 0.5], "x": 0}, ADD_TOOL_SCHEMA)
    ) == [
        "$.terms[0] minimum",
        "$.terms[1] type",
        "$.terms[2] type",
        "$.x not allowed",
    ]


def test_rejects_unsupported_schema():
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_schema({"properties": {"a": {"oneOf": []}}})
