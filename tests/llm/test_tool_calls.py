"""Tests for linking, ordering, validating and serialising tool calls, using synthetic chat turns."""

import json
import random

import pytest
from pyspark.sql import functions as F

from jobloom.llm.json_schema import find_violations
from jobloom.llm.tool_calls import MESSAGES_SCHEMA, link_tool_calls
from tests.llm.corpora import create_documents_df
from tests.support.compare import get_physical_plan

TOOLS = {"find": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def make_turn(conv_id, turn, text, *calls):
    return (
        conv_id,
        turn,
        "assistant" if calls else "user",
        text,
        list(calls) or None,
        None,
    )


def make_tool_call(call_id, *dependencies, name="find", arguments="{}"):
    return call_id, name, arguments, list(dependencies)


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def create_transcripts_df(spark, rows):
    chats = {}
    for row in sorted(
        link_tool_calls(
            create_documents_df(spark, rows, MESSAGES_SCHEMA), TOOLS
        ).collect(),
        key=lambda row: row.position,
    ):
        chats.setdefault(row.conv_id, []).append(row)
    assert all(
        [row.position for row in chat] == list(range(len(chat)))
        for chat in chats.values()
    )
    return chats


@pytest.fixture(scope="module")
def chats(spark):
    arguments = '{ "z": {"b": 1.50, "a": [true, null]}, "n": 2, "é": "\\u00e9\\n" }'
    valid_rows = [
        make_turn(1, 0, 'Say "hi"'),
        make_turn(
            1,
            1,
            None,
            make_tool_call("second", "first"),
            make_tool_call("first", arguments=arguments),
        ),
        result(1, 2, "second"),
        result(1, 3, "first", "x" * 2_000_000),
        make_turn(1, 4, "Thanks"),
    ]
    unresolvable_calls = [
        make_tool_call("a", "b"),
        make_tool_call("b", "a"),
        make_tool_call("c", "b"),
        make_tool_call("d", "gone", None),
        make_tool_call("d"),
        make_tool_call(None),
    ]
    invalid_calls = [
        make_tool_call("e", name="other"),
        make_tool_call("f", arguments="{oops"),
        make_tool_call("g", arguments='{"n": "2"}'),
        None,
    ]
    invalid_rows = [
        make_turn(2, 0, None, *unresolvable_calls),
        make_turn(2, 1, None, *invalid_calls),
        *(result(2, 2, call_id) for call_id in "abcdef"),
        result(2, 3, "a", "again"),
        result(2, 4, "first"),
        result(2, 5, None),
    ]
    edge_case_rows = [
        make_turn(None, None, "last"),
        make_turn(None, 1, None),
        make_turn(None, 1, None),
        make_turn(None, 1, "tie"),
        (3, *[None] * 5),
    ]
    return create_transcripts_df(spark, valid_rows + invalid_rows + edge_case_rows)


def test_results_follow_calls_in_dependency_order(chats):
    assert [row.json[:150] for row in chats[1]] == [
        '{"content":"Say \\"hi\\"","role":"user","type":"message"}',
        '{"arguments":{"n":2,"z":{"a":[true,null],"b":1.5},"é":"é\\n"},"id":"first","name":"find","role":"assistant",'
        '"type":"call"}',
        '{"content":"' + "x" * 138,
        '{"arguments":{},"id":"second","name":"find","role":"assistant","type":"call"}',
        '{"content":"done","id":"second","name":"find","role":"tool","type":"result"}',
        '{"content":"Thanks","role":"user","type":"message"}',
    ]
    assert len(json.loads(chats[1][2].json)["content"]) == 2_000_000 and not any(
        row.problems for row in chats[1]
    )


def test_reports_all_validation_errors_without_dropping_rows(chats):
    assert [
        (row.kind, row.call_id, *row.problems) for row in chats[2] if row.problems
    ] == [
        *(("call", call_id, "circular") for call_id in "abc"),
        ("call", "d", "unknown dependency"),
        ("call", "d", "repeated id"),
        ("call", None, "no id"),
        ("call", "e", "unknown tool"),
        ("call", "f", "malformed arguments"),
        ("call", "g", "no result", "$.n: type"),
        ("call", None, "no id", "malformed arguments"),
        ("result", "a", "repeated id"),
        ("result", "first", "no call"),
        ("result", None, "no id"),
    ]
    assert len(chats[2]) == 19 and any(
        json.loads(row.json).get("content") == "{oops" for row in chats[2]
    )


def test_handles_nulls_ties_and_duplicate_rows(chats):
    *tied, last = (json.loads(row.json)["content"] for row in chats[None])
    assert (sorted(tied), last, chats[3][0].json) == (
        ["", "tie"],
        "last",
        '{"content":"","type":"message"}',
    )


def test_call_order_matches_reference_topological_sort(spark):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id, num_calls in enumerate([100, 30, 30]):
        dependencies = {
            n: (
                rng.sample(range(n), min(n, rng.randrange(3)))
                if conv_id
                else [n - 1][:n]
            )
            for n in range(num_calls)
        }
        turns, sort_keys = rng.sample(range(num_calls), num_calls), {}
        for n in range(num_calls):
            dependency_keys = [sort_keys[dependency] for dependency in dependencies[n]]
            sort_keys[n] = (
                max([turns[n], *(key[0] for key in dependency_keys)]),
                max([0, *(key[1] + 1 for key in dependency_keys)]),
                turns[n],
            )
            rows.append(
                make_turn(
                    conv_id,
                    turns[n],
                    None,
                    make_tool_call(str(n), *map(str, dependencies[n])),
                )
            )
        expected[conv_id] = sorted(sort_keys, key=sort_keys.get)
    actual = create_transcripts_df(spark, rows)
    assert {
        conv_id: [int(row.call_id) for row in chat] for conv_id, chat in actual.items()
    } == expected


def test_handles_empty_table_and_uses_no_python_udfs(spark):
    linked_df = link_tool_calls(create_documents_df(spark, [], MESSAGES_SCHEMA), TOOLS)
    assert (
        linked_df.collect() == []
        and "Python" not in get_physical_plan(linked_df)
        and "Arrow" not in get_physical_plan(linked_df)
    )


def test_schema_violations(spark):
    schema = {
        "type": "object",
        "required": ["q"],
        "additionalProperties": False,
        "properties": {
            "q": {"type": ["string", "null"], "minLength": 2, "pattern": "^a"},
            "n": {"type": "integer", "minimum": 1, "maximum": 9},
            "tags": {
                "maxItems": 2,
                "items": {"properties": {"k": {"enum": ["x", 1]}}, "required": ["k"]},
            },
        },
    }
    cases = {
        '{"q": null, "n": 9.0, "tags": [{"k": 1}, {"k": "x"}]}': [],
        '{"q": "b", "n": 0}': ["$.q: pattern", "$.q: minLength", "$.n: minimum"],
        '{"q": 12, "n": 9.5}': ["$.q: type", "$.n: type", "$.n: maximum"],
        '{"n": null, "more": 1}': ["$.q: required", "$.n: type", "$.more: not allowed"],
        '{"q": "ab", "tags": [{"k": "1"}, {}, 3]}': [
            "$.tags: maxItems",
            "$.tags[0].k: enum",
            "$.tags[1].k: required",
        ],
        "[]": ["$: type"],
    }
    json_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            json_df.select(
                "text", find_violations(F.parse_json("text"), schema)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.parse_json("text"), {"oneOf": []})
