"""Linking and formatting of hand-written chats. All turns and tools are made up for the tests."""

import json
from collections import Counter

import pyarrow as pa
import pytest

from meterworks.llm import hot_keys
from meterworks.llm.tool_calls import (
    CALL,
    RESULT,
    canonical_json,
    format_chats,
    schema_violations,
)
from tests.helpers import collect_rows

TOOLS = {
    "add": {
        "type": "object",
        "required": ["terms"],
        "additionalProperties": False,
        "properties": {
            "terms": {"type": "array", "items": {"type": "integer", "maximum": 9}},
            "base": {"enum": [1]},
        },
    }
}


def make_tool_call(call_id, *terms, name="add"):
    terms = [{"$ref": term} if isinstance(term, str) else term for term in terms]
    return {"name": name, "id": call_id, "arguments": {"terms": terms}}


def make_tool_call_turn(*calls):
    return CALL, json.dumps(calls, indent=1)


def result(call_id, content=0):
    return RESULT, json.dumps({"id": call_id, "content": content})


def make_conversation(conv_id, *turns):
    return [(conv_id, turn_index, *turn) for turn_index, turn in enumerate(turns)]


def format_chat_rows(spark, rows, **options):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
        "place": pa.string(),
    }
    turns_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )
    return format_chats(turns_df.coalesce(2), TOOLS, **options)


INVALID_CONVERSATION_CASES = [
    ([make_tool_call_turn(make_tool_call("a", 1))], ["unanswered_call"]),
    ([result("a")], ["orphan_result"]),
    (
        [make_tool_call_turn(make_tool_call("a", 1)), result("a"), result("a", 1)],
        ["repeated_result"],
    ),
    (
        [
            make_tool_call_turn(make_tool_call("a", 1)),
            result("a"),
            make_tool_call_turn(make_tool_call("a", 2)),
        ],
        ["repeated_call_id"],
    ),
    (
        [make_tool_call_turn(make_tool_call("a", name="sub")), result("a")],
        ["unknown_tool"],
    ),
    (
        [make_tool_call_turn(make_tool_call("a", 10)), result("a")],
        ["bad_arguments: $.terms[0] is out of range"],
    ),
    (
        [
            make_tool_call_turn(make_tool_call("a", "b")),
            make_tool_call_turn(make_tool_call("b")),
            result("a"),
            result("b"),
        ],
        ["unmet_dependency: b"],
    ),
    (
        [make_tool_call_turn(make_tool_call("a", "a")), result("a")],
        ["dependency_cycle", "unmet_dependency: a"],
    ),
    (
        [(CALL, '{"id":"a"'), (CALL, None), (CALL, "[" * 100_000)],
        ["malformed_tool_call"] * 3,
    ),
    (
        [
            (RESULT, '{"id":"a","content":NaN}'),
            (RESULT, '{"id":"\\ud800"}'),
            (RESULT, ""),
        ],
        ["malformed_tool_result"] * 3,
    ),
]


@pytest.fixture(scope="module")
def records(spark):
    string_args_call = {
        "id": "a",
        "name": "add",
        "arguments": '{ "terms": [1.0, 2], "base": 1 }',
    }
    call_turn = make_tool_call_turn(
        make_tool_call("c", "b", "a"), make_tool_call("b", "a"), string_args_call
    )
    rows = (
        make_conversation(
            -1,
            ("user", "Süm\x1f?"),
            result("b"),
            call_turn,
            result("c", {"z": 1, "y": 0.5}),
            result("a"),
        )
        * 2
    )
    rows += [
        (None, None, None, None),
        (None, None, "user", ""),
        (-2, 0, "user", "x" * 500_000),
        (-2, 0, "system", ""),
    ]
    rows += [
        row
        for conv_id, (turns, _) in enumerate(INVALID_CONVERSATION_CASES)
        for row in make_conversation(conv_id, *turns)
    ]
    return {
        record["conv_id"]: record
        for record in format_chat_rows(spark, rows[::-1]).toArrow().to_pylist()
    }


def test_calls_are_ordered_by_dependency_and_precede_their_results(records):
    assert records[-1]["chat"] == (
        '{"messages":[{"content":"Süm\\u001f?","role":"user"},'
        '{"arguments":{"base":1,"terms":[1,2]},"id":"a","name":"add","role":"tool_call"},'
        '{"content":0,"id":"a","role":"tool_result"},'
        '{"arguments":{"terms":[{"$ref":"a"}]},"id":"b","name":"add","role":"tool_call"},'
        '{"content":0,"id":"b","role":"tool_result"},'
        '{"arguments":{"terms":[{"$ref":"b"},{"$ref":"a"}]},"id":"c","name":"add","role":"tool_call"},'
        '{"content":{"y":0.5,"z":1},"id":"c","role":"tool_result"}]}'
    )
    assert [records[-1][name] for name in ("valid", "n_messages", "n_calls")] == [
        True,
        7,
        3,
    ]


@pytest.mark.parametrize("conv_id", range(len(INVALID_CONVERSATION_CASES)))
def test_invalid_conversation_reports_problems_and_keeps_all_messages(records, conv_id):
    (turns, expected_problems), record = (
        INVALID_CONVERSATION_CASES[conv_id],
        records[conv_id],
    )
    assert [entry["problem"] for entry in record["problems"]] == expected_problems
    assert record["n_messages"] == len(turns) and not record["valid"]


def test_edge_case_turns_are_preserved_and_json_is_canonical(records):
    assert (
        records[None]["chat"]
        == '{"messages":[{"content":null,"role":null},{"content":"","role":"user"}]}'
    )
    assert [
        len(message["content"])
        for message in json.loads(records[-2]["chat"])["messages"]
    ] == [0, 500_000]
    assert all(
        record["chat"] == canonical_json(json.loads(record["chat"]))
        for record in records.values()
    )


def test_splitting_long_conversation_preserves_call_result_links(spark):
    rows = make_conversation(
        1,
        make_tool_call_turn(make_tool_call("a")),
        *[("user", "more")] * 8,
        result("a"),
    )
    rows += [(1, 4, "user", str(i)) for i in range(3)]
    actual_df = format_chat_rows(spark, rows, max_turns=4).select(
        "first_turn", "part", "n_messages", "valid"
    )
    assert collect_rows(actual_df) == [
        (0, 0, 5, True),
        (4, 0, 4, True),
        (5, 1, 3, True),
        (8, 0, 1, True),
    ]


def test_hot_key_handling_does_not_change_results(spark, monkeypatch):
    rows = [(None, None, ["user", None][i % 2], str(i)) for i in range(3_000)]
    rows += [
        (1, 0, *make_tool_call_turn(make_tool_call("a"))),
        (1, 1, *result("a")),
        *[(1, 2, "user", "again")] * 500,
    ]
    rows += [
        (1, 3 + i % 5, *make_tool_call_turn(make_tool_call(f"c{i}", "a", "absent")))
        for i in range(298)
    ]
    actual = format_chat_rows(spark, rows, max_turns=100).toArrow().to_pylist()
    monkeypatch.setattr(hot_keys, "_HOT_KEYS", 0)
    baseline = format_chat_rows(spark, rows, max_turns=100).toArrow().to_pylist()

    assert sorted(actual, key=repr) == sorted(baseline, key=repr)
    assert sorted(record["n_messages"] for record in actual) == [100] * 32 + [101]
    problem_counts = Counter(
        entry["problem"] for record in actual for entry in record["problems"]
    )
    assert problem_counts == {"unanswered_call": 298, "unmet_dependency: absent": 298}


def test_empty_input_returns_no_records(spark):
    assert collect_rows(format_chat_rows(spark, [])) == []


@pytest.mark.parametrize(
    ("arguments", "violations"),
    [
        ({"terms": [], "base": 1}, []),
        ([], ["$ is not of type object"]),
        ({"extra": 1}, ["$.terms is missing", "$.extra is not allowed"]),
        ({"terms": [True]}, ["$.terms[0] is not of type integer"]),
        (
            {"terms": {"$ref": "a"}, "base": True},
            ["$.base is not among the allowed values"],
        ),
    ],
)
def test_arguments_are_validated_against_schema(arguments, violations):
    assert list(schema_violations(arguments, TOOLS["add"])) == violations
