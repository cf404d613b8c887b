"""Tests for tool-call chat formatting, using synthetic conversations and tools."""

import json
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import LONG_TEXT
from tests.support import configured, get_physical_plan, create_df, values
from voltrail.llm.json_schema import parse_schema, find_violations
from voltrail.llm.tool_calls import MESSAGE_SCHEMA, format_tool_chats

FORECAST_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 0]},
        "note": {"type": ["string", "null"]},
        "stops": {
            "type": "array",
            "items": {
                "required": ["at"],
                "properties": {"at": {"items": {"type": "number"}}},
            },
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = [
    ("forecast", json.dumps(FORECAST_SCHEMA)),
    ("forecast", json.dumps(FORECAST_SCHEMA)),
    ("free", None),
    (None, "{}"),
]

ARGUMENT_CASES = {
    '{"city": "Aville", "days": 7.0, "unit": 0, "note": null, "stops": [{"at": [1, 2.5]}]}': [],
    '{"days": 0}': ["$.city: required", "$.days: minimum"],
    '{"city": 5, "days": 8}': ["$.city: type", "$.days: maximum"],
    '{"city": null, "days": 1.5, "unit": "0"}': [
        "$.city: type",
        "$.days: type",
        "$.unit: enum",
    ],
    '{"city": "", "days": "3", "note": true, "x.y": {}}': [
        "$.days: type",
        "$.note: type",
        "$.x.y: unexpected",
    ],
    '{"city": "", "stops": [{}, {"at": [1, "2"]}]}': [
        "$.stops[0].at: required",
        "$.stops[1].at[1]: type",
    ],
    "[]": ["$: type"],
}


def call(call_id, *depends_on, name="free", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def answer(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def make_text_message(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


MESSAGES = [
    *[make_text_message(1, 0, 'Weather in "Aville"?\n😀')] * 2,
    *[
        make_tool_call_message(
            1,
            1,
            call(
                "a", name="forecast", arguments='{ "days":2,\n"city": "\\u0041ville" }'
            ),
        )
    ]
    * 2,
    *[answer(1, 3, "a", "Sunny")] * 2,
    make_text_message(1, 2, "Take your time."),
    make_tool_call_message(
        2, 0, call("d", "c", "b"), call("c", "a"), call("b", "a"), call("a"), call("e")
    ),
    *(answer(2, turn, call_id) for turn, call_id in enumerate("dcbae", 1)),
    make_tool_call_message(2, 6, call("f", "d")),
    answer(2, 7, "f"),
    make_tool_call_message(
        3, 0, call("a", "b"), call("b", "a"), call("c", "x"), call("d", "e")
    ),
    make_tool_call_message(
        3, 1, call("e", name="other"), call("a", arguments="{oops"), call(None), None
    ),
    *(
        answer(3, turn, call_id)
        for turn, call_id in enumerate(["a", "b", "c", "d", "d", "z", None], 2)
    ),
    make_tool_call_message(4, 0, call("a", name="forecast", arguments='{"city": 1}')),
    answer(4, 1, "a"),
    make_text_message(5, 0, LONG_TEXT, role=None),
    make_text_message(5, 0, None),
    make_text_message(None, None, "lost"),
]


@pytest.fixture(scope="module")
def tools(spark):
    return create_df(spark, "name string, parameters string", TOOLS)


@pytest.fixture(scope="module")
def formatted(spark, tools):
    messages_df = create_df(spark, MESSAGE_SCHEMA, MESSAGES)
    return format_tool_chats(
        messages_df.withColumns(
            dict.fromkeys(["message", "calls", "json", "part"], F.lit(1))
        ),
        tools,
    )


@pytest.fixture(scope="module")
def chats(formatted):
    return {row.conv_id: row for row in formatted.collect()}


def test_validates_arguments_against_nested_schema(spark):
    cases_df = create_df(
        spark,
        "arguments string, schema string",
        ((args, json.dumps(FORECAST_SCHEMA)) for args in ARGUMENT_CASES),
    )
    parsed_df = cases_df.selectExpr("arguments", f"{parse_schema('schema')} AS schema")
    violations_df = parsed_df.selectExpr(
        "arguments", f"sort_array({find_violations('parse_json(arguments)', 'schema')})"
    )
    assert dict(violations_df.collect()) == ARGUMENT_CASES


def test_result_follows_its_call_in_canonical_json(chats):
    forecast_call = {
        "id": "a",
        "name": "forecast",
        "arguments": {"days": 2, "city": "Aville"},
    }
    assert json.loads(chats[1].json)["messages"] == [
        {"role": "user", "content": 'Weather in "Aville"?\n😀'},
        {"role": "assistant", "content": "", "tool_calls": [forecast_call]},
        {"role": "tool", "content": "Sunny", "tool_call_id": "a"},
        {"role": "user", "content": "Take your time."},
    ]
    assert (chats[1].valid, chats[1].n_messages, chats[1].n_calls) == (True, 4, 1)
    for chat in chats.values():
        assert chat.json == json.dumps(
            json.loads(chat.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )


def test_calls_and_results_are_topologically_sorted(chats):
    first, *rest = json.loads(chats[2].json)["messages"]
    assert (
        [tool_call["id"] for tool_call in first["tool_calls"]]
        == [result["tool_call_id"] for result in rest[:5]]
        == list("aecbd")
    )
    assert chats[2].valid


def test_handles_long_dependency_chains_and_cycles(spark, tools):
    ids = [f"c{n}" for n in range(1_500)]
    chain = [call(ids[0]), *map(call, ids[1:], ids)]
    cycle = list(map(call, ids, [ids[-1], *ids]))
    messages_df = create_df(
        spark,
        MESSAGE_SCHEMA,
        [
            make_tool_call_message(1, 0, *reversed(chain)),
            make_tool_call_message(2, 0, *cycle),
        ],
    )
    chain_chat, cycle_chat = (
        format_tool_chats(messages_df, tools).orderBy("conv_id").collect()
    )
    assert [
        tool_call["id"]
        for tool_call in json.loads(chain_chat.json)["messages"][0]["tool_calls"]
    ] == ids
    assert {error.problem for error in chain_chat.problems} == {"call without result"}
    assert {
        error.call_id
        for error in cycle_chat.problems
        if error.problem == "cyclic dependency"
    } == set(ids)


def test_reports_all_validation_errors_without_dropping_messages(chats):
    assert set(chats[3].problems) == {
        (0, "a", "cyclic dependency"),
        (0, "b", "cyclic dependency"),
        (0, "c", "unknown dependency"),
        (0, "d", "later dependency"),
        (1, "a", "repeated call id"),
        (1, "a", "malformed arguments"),
        (1, "e", "unknown tool"),
        (1, "e", "call without result"),
        (1, None, "call without id"),
        (1, None, "call without result"),
        (6, "d", "repeated result"),
        (7, "z", "result without call"),
        (8, None, "result without call"),
    }
    assert (chats[3].valid, chats[3].n_messages) == (
        False,
        9,
    ) and '"arguments":"{oops"' in chats[3].json
    assert chats[4].problems == [(0, "a", "$.city: type")]


def test_keeps_messages_with_null_fields_or_tied_turns(chats):
    assert {
        message["content"] for message in json.loads(chats[5].json)["messages"]
    } == {LONG_TEXT, ""}
    assert chats[5].problems == [(0, None, "missing role")]
    assert [error.problem for error in chats[None].problems] == [
        "missing conv_id",
        "missing turn",
    ]


def test_splits_large_conversations_into_bounded_parts(spark, tools):
    rows = [
        *(make_text_message(1, n, "next") for n in range(19)),
        make_tool_call_message(1, 19, call("a")),
        answer(1, 20, "a"),
    ]
    rows += [make_text_message(2, 0, f"tie {n}") for n in range(300)]
    parts_df = format_tool_chats(
        create_df(spark, MESSAGE_SCHEMA, rows),
        tools,
        turns_per_part=10,
        max_messages=30,
    )
    long_parts, tied_parts = (
        values(parts_df.where(f"conv_id = {conv_id} AND valid"), "part", "n_messages")
        for conv_id in (1, 2)
    )
    assert long_parts == [(0, 10), (1, 11)]
    assert sum(n for _, n in tied_parts) == 300 and max(n for _, n in tied_parts) < 60


def test_plan_uses_hash_joins_and_no_python_udfs(spark, formatted):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(formatted.select("*"))
    assert "ShuffledHashJoin" in plan and not re.search(
        "Python|Pandas|Arrow|SortMergeJoin|NestedLoop", plan
    )


def test_empty_input_returns_no_rows(spark, tools):
    assert (
        format_tool_chats(
            create_df(spark, MESSAGE_SCHEMA, []), tools.limit(0)
        ).collect()
        == []
    )
