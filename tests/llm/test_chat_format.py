"""Tests for conversation formatting. All chat turns and tools in this file are synthetic."""

import json
import random

import pytest

from blocktime.llm import chat_format
from blocktime.llm.chat_format import format_conversations
from blocktime.llm.tool_calls import link_tool_calls, serialise_conversations
from tests.llm.test_tool_calls import (
    TOOL_SCHEMAS,
    tool_message,
    assistant_message,
    make_tool_call,
    make_chat_df,
)
from tests.support import physical_plan, rows


def random_messy_chat_log(rng):
    """Generate conversations of varying sizes with nulls, ties, duplicate rows and reused IDs."""
    ids, choice = [*"abcdef", "", None], rng.choice
    arguments = [None, "{", '{"terms": [1.0]}', '{"terms": [-1], "é": 0, "z": 0}']

    def random_tool_call():
        dependencies = rng.sample(ids, choice([0, 0, 1, 2]))
        return make_tool_call(
            choice(ids),
            *dependencies,
            name=choice([*TOOL_SCHEMAS, None]),
            arguments=choice(arguments),
        )

    messages = []
    for conv_id in [None, *range(60)]:
        for _ in range(choice([1, 4, 10, 30])):
            calls = choice(
                [
                    None,
                    [],
                    [None, random_tool_call()],
                    [random_tool_call() for _ in range(3)],
                ]
            )
            turn = choice([None, *range(-2, 6)])
            role = choice(["user", "assistant", "tool", None])
            messages.append(
                (
                    conv_id,
                    turn,
                    role,
                    choice([None, "", '5% "é"\n']),
                    calls,
                    choice(ids),
                )
            )
    messages += rng.sample(messages, 50)
    rng.shuffle(messages)
    return messages


def test_single_task_and_distributed_formatting_match(spark, many_partitions):
    messages = make_chat_df(spark, random_messy_chat_log(random.Random(1)))
    distributed = serialise_conversations(link_tool_calls(messages, TOOL_SCHEMAS), 2)
    expected = rows(distributed)
    assert len({problem.split(":")[0] for part in expected for problem in part[4]}) == 9
    for max_collect_bytes in (1000, chat_format.MAX_COLLECT_BYTES):
        parts = format_conversations(messages, TOOL_SCHEMAS, 2, max_collect_bytes)
        assert parts.dtypes == distributed.dtypes and rows(parts) == expected


def test_only_large_conversations_use_distributed_formatting(spark, monkeypatch):
    texts = {
        1: ["short"],
        2: ["long " * 500_000],
        None: [f"{n:3000}" for n in range(800)],
    }
    messages = [
        (conv_id, turn, "user", text, None, None)
        for conv_id, conv_texts in texts.items()
        for turn, text in enumerate(conv_texts)
    ]
    distributed_ids = set()

    def spy_link_tool_calls(df, tools):
        distributed_ids.update(conv_id for (conv_id,) in rows(df.select("conv_id")))
        return link_tool_calls(df, tools)

    monkeypatch.setattr(chat_format, "link_tool_calls", spy_link_tool_calls)
    actual = {conv_id: [] for conv_id in texts}
    for conv_id, *_, text in rows(
        format_conversations(make_chat_df(spark, messages), TOOL_SCHEMAS)
    ):
        actual[conv_id] += [event["content"] for event in json.loads(text)["events"]]
    assert actual == texts and distributed_ids == {2, None}


def test_small_conversations_are_shuffled_once(spark):
    parts = format_conversations(
        make_chat_df(
            spark, [tool_message(0, "a"), assistant_message(1, make_tool_call("a"))]
        ),
        TOOL_SCHEMAS,
    )
    assert physical_plan(parts).count("- Exchange") == 1
    assert rows(parts.drop("json")) == [(1, 0, 3, 1, [])]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_chat_df(spark, []), TOOL_SCHEMAS).collect() == []


def test_rejects_unsupported_tool_schema(spark):
    with pytest.raises(ValueError, match="oneOf"):
        format_conversations(make_chat_df(spark, []), {"add": {"oneOf": []}})
