"""Tests for linking tool calls to their results. All chat turns are synthetic."""

import json
import random
from graphlib import TopologicalSorter

import pytest

from filedrop.llm.json_schema import violations_sql
from filedrop.llm.tool_calls import TOOL_CALLS_SCHEMA, link_tool_calls
from filedrop.operators import running
from tests.llm.corpora import add_conflicting_columns

MESSAGES_SCHEMA = f"conv_id BIGINT, turn BIGINT, role STRING, text STRING, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id STRING"
TOOL_ARGUMENTS_SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": ["string", "null"], "minLength": 1, "maxLength": 3},
        "n": {"type": "integer", "minimum": 1, "maximum": 5},
        "unit": {"enum": ["c", 1]},
        "rows": {
            "maxItems": 2,
            "items": {"required": ["id"], "properties": {"id": {"type": "number"}}},
        },
        "cube": {"items": {"items": {"items": {"type": "number"}}}},
    },
}


@pytest.fixture
def tools(table):
    rows = [
        ("find", json.dumps(TOOL_ARGUMENTS_SCHEMA)),
        ("any", None),
        ("bad", "{"),
        (None, "{}"),
    ]
    return table("name STRING, parameters STRING", *rows)


def call(call_id, arguments="{}", name="any"):
    return {"id": call_id, "name": name, "arguments": arguments}


def to_canonical_json(**fields):
    non_null_fields = {key: value for key, value in fields.items() if value is not None}
    return json.dumps(
        non_null_fields, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )


def test_validates_arguments_against_json_schema(table):
    cases = {
        '{"q": "猫猫猫", "n": 5.0, "unit": 1, "rows": [{"id": 1e3}]}': [],
        '{"q": null}': [],
        "[]": ["type:$"],
        '{"other": 1}': ["required:$.q", "unexpected:$.other"],
        '{"q": "", "n": 0.5, "unit": "1"}': [
            "enum:$.unit",
            "minLength:$.q",
            "minimum:$.n",
            "type:$.n",
        ],
        '{"q": "long", "n": "3"}': ["maxLength:$.q", "type:$.n"],
        '{"q": "a", "rows": [{"id": true}, {}, 7]}': [
            "maxItems:$.rows",
            "required:$.rows[1].id",
            "type:$.rows[0].id",
        ],
        '{"q": "a", "cube": [[[1]]]}': ["too_deep:$.cube[0][0][0]"],
    }
    df = table(
        "arguments STRING, rules STRING",
        *((arguments, json.dumps(TOOL_ARGUMENTS_SCHEMA)) for arguments in cases),
    )
    violations_df = df.selectExpr(
        "arguments",
        f"sort_array({violations_sql('parse_json(arguments)', 'parse_json(rules)', 3)}) v",
    )
    assert dict(violations_df.collect()) == cases


def test_sorts_calls_topologically_and_results_in_call_order(table, tools, monkeypatch):
    monkeypatch.setattr(running, "STRETCH_ROWS", 64)
    rng = random.Random(0)
    rows = []
    expected = {1: [], 2: []}
    for turn in range(60):
        conv_id, call_ids = 1 + (turn > 50), [
            f'c"{turn % 51}é{n}' for n in range(rng.randint(1, 6))
        ]
        dependencies = {
            call_id: rng.sample(call_ids[:n], rng.randint(0, n))
            for n, call_id in enumerate(call_ids)
        }
        arguments = {
            call_id: {
                "z": 1,
                "in": [{"$ref": ref_id} for ref_id in dependencies[call_id]],
            }
            for call_id in call_ids
        }
        rng.shuffle(call_ids)
        logged_calls = [
            call(call_id, json.dumps(arguments[call_id])) for call_id in call_ids
        ]
        rows.append((conv_id, turn, "assistant", "a\n😀", logged_calls, None))
        rows += [
            (conv_id, rng.randrange(99), "tool", f"{turn}", None, call_id)
            for call_id in call_ids
        ]
        sorter, sorted_ids = TopologicalSorter(dependencies), []
        sorter.prepare()
        while ready := sorter.get_ready():
            sorted_ids += sorted(ready, key=call_ids.index)
            sorter.done(*ready)
        expected_calls = [call(call_id, arguments[call_id]) for call_id in sorted_ids]
        expected[conv_id].append(
            to_canonical_json(
                role="assistant", content="a\n😀", tool_calls=expected_calls
            )
        )
        expected[conv_id] += [
            to_canonical_json(role="tool", content=f"{turn}", tool_call_id=call_id)
            for call_id in sorted_ids
        ]
    actual = link_tool_calls(
        add_conflicting_columns(table(MESSAGES_SCHEMA, *rows, *rows[:9])), tools
    ).collect()
    assert sorted(
        (row.conv_id, row.position, row.json, row.problems) for row in actual
    ) == [
        (conv_id, position, text, [])
        for conv_id, texts in expected.items()
        for position, text in enumerate(texts)
    ]


def test_invalid_messages_are_kept_and_flagged(table, tools):
    cyclic_calls = [call("x", '{"$ref": "y"}'), call("y", '{"$ref": "x"}')]
    invalid_call_problems = ["malformed_arguments", "unknown_tool"]
    missing_id_problems = ["call_without_id", "unanswered_call"]
    cases = [
        (
            (0, "assistant", None, [call("a", '{"n": 9, "q": "a"}', "find")], None),
            ["maximum:$.n"],
        ),
        ((1, "tool", "first", None, "a"), []),
        ((9, "tool", "second", None, "a"), ["duplicate_result"]),
        (
            (2, "assistant", "", [call("a", "{oops", "lost")], None),
            ["duplicate_call", *invalid_call_problems],
        ),
        ((3, "tool", "x" * 2_000_000, [], "never"), ["orphan_result"]),
        (
            (4, "assistant", None, [call("b", '{"$ref": "x"}')], None),
            ["unanswered_call", "unresolved_reference"],
        ),
        (
            (5, "assistant", None, cyclic_calls, None),
            ["cyclic_reference", "unanswered_call"],
        ),
        (
            (6, "assistant", None, [call(None, name="bad")], None),
            [*missing_id_problems, "malformed_schema"],
        ),
        (
            (7, "assistant", None, [None], None),
            [*missing_id_problems, *invalid_call_problems],
        ),
        ((None, None, None, None, None), ["missing_role"]),
    ]
    actual = (
        link_tool_calls(
            table(MESSAGES_SCHEMA, *((None, *row) for row, _ in cases)), tools
        )
        .orderBy("position")
        .collect()
    )
    assert [(row.turn, row.problems) for row in actual] == [
        (row[0], sorted(problems)) for row, problems in cases
    ]
    assert (
        json.loads(actual[3].json)["tool_calls"] == [call("a", "{oops", "lost")]
        and actual[-1].json == "{}"
    )


def test_handles_chats_without_tools_and_empty_tables(table, tools):
    messages_df = table(
        "conv_id BIGINT, turn INT, role STRING, text STRING",
        (1, 0, "user", "Hi"),
        (1, 0, "user", "Ho"),
    )
    assert sorted(
        row.position for row in link_tool_calls(messages_df, tools.limit(0)).collect()
    ) == [0, 1]
    assert link_tool_calls(table(MESSAGES_SCHEMA), tools).collect() == []
