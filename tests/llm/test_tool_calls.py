"""Tests for tool call linking, ordering, validation and serialization on synthetic chat turns."""

import json
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from termatlas.llm.json_schema import canonicalize_json
from termatlas.llm.tool_calls import MESSAGES_SCHEMA, TOOLS_SCHEMA, link_tool_calls
from tests.llm.corpus import with_clashing_columns
from tests.support import get_executed_plan, create_df, records

BOOKING_SCHEMA = {
    "type": "object",
    "required": ["town"],
    "additionalProperties": False,
    "properties": {
        "town": {"type": "string", "minLength": 2, "maxLength": 5},
        "nights": {"type": "integer", "minimum": 1, "maximum": 9},
        "board": {"enum": ["half", 0, None]},
        "note": {"type": ["string", "null"]},
        "version": {"const": 2},
        "extras": {"additionalProperties": {"type": "boolean"}},
        "guests": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": {"required": ["age"], "properties": {"age": {"type": "number"}}},
        },
    },
}
BOOKING_VALIDATION_CASES = {
    '{"town": "Ys", "nights": 9.0, "board": null, "note": null, "guests": [{"age": 1.5}]}': [],
    '{"town": {"$ref": "first"}, "version": 2, "extras": {"pool": true}}': [],
    '{"town": "Ys", "version": 0.2e1, "board": 0e0}': [],
    "{}": ["$.town: required"],
    "[]": ["$: type"],
    '{"town": 5, "nights": "5"}': ["$.nights: type", "$.town: type"],
    '{"town": "Ys", "pets": 1}': ["$.pets: not_allowed"],
    '{"town": "Y", "nights": 0.5}': [
        "$.nights: minimum",
        "$.nights: type",
        "$.town: minLength",
    ],
    '{"town": "Ys-on-Sea", "nights": 10}': ["$.nights: maximum", "$.town: maxLength"],
    '{"town": "Ys", "board": "0", "version": 1}': ["$.board: enum", "$.version: const"],
    '{"town": "Ys", "guests": [], "extras": {"a": 1}}': [
        "$.extras.a: type",
        "$.guests: minItems",
    ],
    '{"town": "Ys", "guests": [{"age": 3}, {"age": "x"}, {}]}': [
        "$.guests: maxItems",
        "$.guests[1].age: type",
        "$.guests[2].age: required",
    ],
    '{"town": "Ys"': ["malformed_arguments"],
    '{"town": "Ys"} and more': ["malformed_arguments"],
    '{"town": "Ys", "town": "Ur"}': ["malformed_arguments"],
    "": ["malformed_arguments"],
    None: ["malformed_arguments"],
}
ORDERED, FAULTY, BOOKED, TANGLED, CANONICAL, LONG = range(6)
LONG_TEXT = 'say "ü" \\ \n' * 100_000


def make_ref_arguments(*call_ids):
    return json.dumps({"inputs": [{"$ref": call_id} for call_id in call_ids]})


def make_tool_call_message(conv_id, turn, *calls, text=None):
    tool_calls = [dict(zip(("id", "name", "arguments"), call)) for call in calls]
    return conv_id, turn, "assistant", text, tool_calls, None


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def generate_dependent_calls():
    """Return a shuffled mapping of 40 call IDs to their dependencies (up to two earlier calls)."""
    rng = random.Random(1)
    dependencies = [
        (f"c{n}", [f"c{m}" for m in rng.sample(range(n), min(n, 2))]) for n in range(40)
    ]
    return dict(rng.sample(dependencies, len(dependencies)))


def run_link_tool_calls(spark, messages):
    tools = [("book", json.dumps(BOOKING_SCHEMA)), ("any", None), ("any", "{}")]
    tools += [(None, "{}"), ("odd", "{")]
    return link_tool_calls(
        with_clashing_columns(
            create_df(spark, messages, StructType.fromDDL(MESSAGES_SCHEMA))
        ),
        create_df(spark, tools, StructType.fromDDL(TOOLS_SCHEMA)),
    )


@pytest.fixture(scope="module")
def linked(spark):
    invalid_calls = [
        ("a", "any", make_ref_arguments("b")),
        ("b", "any", make_ref_arguments("a")),
        ("c", "any", make_ref_arguments("z", "late")),
    ]
    invalid_calls += [("d", "odd", "1"), ("d", "any", "2"), (None, None, "3")]
    invalid_calls.append(("e", "gone", make_ref_arguments("late")))
    chained_calls = [
        ("c", "any", make_ref_arguments("a", "b")),
        ("b", "any", make_ref_arguments("a")),
        ("a", "any", "{}"),
    ]
    booking_calls = [
        (str(n), "book", arguments)
        for n, arguments in enumerate(BOOKING_VALIDATION_CASES)
    ]
    messages = [
        (ORDERED, 0, "user", "Plan it", None, None),
        make_tool_call_message(ORDERED, 1, *chained_calls),
        result(ORDERED, 2, "c"),
        result(ORDERED, 3, "a"),
        make_tool_call_message(
            ORDERED, 4, ("d", "any", make_ref_arguments("c")), text="One more"
        ),
        result(ORDERED, 5, "d"),
        result(ORDERED, 6, "b"),
        result(FAULTY, 0, "a"),
        make_tool_call_message(FAULTY, 1, *invalid_calls),
        *[result(FAULTY, 2, "d")] * 2,
        result(FAULTY, 3, "z"),
        result(FAULTY, 4, None, None),
        make_tool_call_message(FAULTY, 5, ("late", "any", "{}")),
        *[(None, None, None, None, None, None)] * 2,
        (None, None, "assistant", None, [None], None),
        make_tool_call_message(BOOKED, 0, ("first", "any", "{}")),
        make_tool_call_message(BOOKED, 1, *booking_calls),
        *[result(BOOKED, 2, call[0]) for call in booking_calls],
        make_tool_call_message(
            TANGLED,
            0,
            *[
                (call_id, "any", make_ref_arguments(*dependencies))
                for call_id, dependencies in generate_dependent_calls().items()
            ],
        ),
        make_tool_call_message(
            CANONICAL,
            0,
            ("a", "any", '{ "z": [1.50, {"y":null, "x":"\\u00e9"}],\n"a":2.0}'),
        ),
        make_tool_call_message(CANONICAL, 1, ("b", "any", '{"cut'), text="Hm"),
        result(CANONICAL, 2, "b", None),
        make_tool_call_message(LONG, 0, ("a", "any", json.dumps({"text": LONG_TEXT}))),
        result(LONG, 1, "a", LONG_TEXT),
    ]
    return run_link_tool_calls(spark, messages).orderBy(
        "conv_id", "turn", "step", "source_turn"
    )


@pytest.fixture(scope="module")
def columns_of(linked):
    rows = records(linked)
    return lambda conv_id, *columns: [
        tuple(row[column] for column in columns)
        for row in rows
        if row["conv_id"] == conv_id
    ]


def test_results_follow_their_calls_in_dependency_order(columns_of):
    rows = columns_of(ORDERED, "turn", "kind", "call_id", "source_turn")
    assert rows == [
        (0, "text", None, 0),
        (1, "call", "a", 1),
        (1, "result", "a", 3),
        (1, "call", "b", 1),
        (1, "result", "b", 6),
        (1, "call", "c", 1),
        (1, "result", "c", 2),
        (4, "text", None, 4),
        (4, "call", "d", 4),
        (4, "result", "d", 5),
    ]
    assert columns_of(ORDERED, "errors") == [([],)] * len(rows)


def test_sorts_calls_by_dependency_depth_then_input_order(columns_of):
    dependencies = generate_dependent_calls()
    depths = {}
    for call_id in sorted(dependencies, key=lambda call_id: int(call_id[1:])):
        depths[call_id] = 1 + max(
            (depths[dependency] for dependency in dependencies[call_id]), default=0
        )
    assert columns_of(TANGLED, "call_id") == [
        (call_id,) for call_id in sorted(dependencies, key=depths.get)
    ]


def test_reports_errors_without_dropping_rows(columns_of):
    assert columns_of(FAULTY, "kind", "call_id", "errors") == [
        ("call", "c", ["unanswered", "unresolved_reference"]),
        ("call", "d", ["duplicate_id"]),
        ("result", "d", ["duplicate_result"]),
        ("result", "d", ["duplicate_result"]),
        ("call", "d", ["duplicate_id"]),
        ("call", None, ["missing_id", "unanswered", "unknown_tool"]),
        ("call", "e", ["unanswered", "unknown_tool", "unresolved_reference"]),
        ("call", "a", ["circular_reference"]),
        ("result", "a", ["early_result"]),
        ("call", "b", ["unanswered", "circular_reference"]),
        ("result", "z", ["orphan_result"]),
        ("result", None, ["orphan_result"]),
        ("call", "late", ["unanswered"]),
    ]


def test_handles_null_fields(columns_of):
    null_call_errors = [
        "missing_id",
        "unanswered",
        "unknown_tool",
        "malformed_arguments",
    ]
    assert columns_of(None, "message", "errors") == [
        *[('{"content":""}', ["unknown_role"])] * 2,
        ('{"role":"assistant","tool_call":{}}', null_call_errors),
    ]


def test_validates_arguments_against_schema(columns_of):
    rows = columns_of(BOOKED, "turn", "kind", "errors")
    assert [row[2] for row in rows if row[:2] == (1, "call")] == list(
        BOOKING_VALIDATION_CASES.values()
    )


def test_json_is_canonical(columns_of):
    call_template = (
        '{"role":"assistant","tool_call":{"arguments":%s,"id":"%s","name":"any"}}'
    )
    assert columns_of(CANONICAL, "message") == [
        (call_template % ('{"a":2,"z":[1.5,{"x":"é","y":null}]}', "a"),),
        ('{"content":"Hm","role":"assistant"}',),
        (call_template % (r'"{\"cut"', "b"),),
        ('{"content":"","role":"tool","tool_call_id":"b"}',),
    ]


def test_equal_numbers_serialize_identically(spark):
    expected = {
        "[1e2, 100.0, 100, 1000E-1, -0.0, -0e0]": "[100,100,100,100,0,0]",
        f"[1e40, {10**40}]": "[1.0E40,1.0E40]",
        r'{"1.0E9": "\"2.0E9\" \\", "b": 1e9}': r'{"1.0E9":"\"2.0E9\" \\","b":1000000000}',
        "[true, false, null, 1e-38]": f"[true,false,null,0.{'0' * 37}1]",
    }
    for mantissa in ("1", "-25", "123456789"):
        for exponent in range(-20, 9):
            fixed_point = f"{Decimal(f'{mantissa}e{exponent}'):f}"
            expected |= {
                f"{mantissa}e{exponent}": fixed_point,
                fixed_point: fixed_point,
            }
    json_df = create_df(
        spark, [(text,) for text in expected], StructType.fromDDL("text string")
    )
    assert (
        dict(json_df.select("text", canonicalize_json(col("text"))).collect())
        == expected
    )


def test_preserves_long_texts(columns_of):
    call_message, result_message = (
        json.loads(message) for (message,) in columns_of(LONG, "message")
    )
    assert (
        call_message["tool_call"]["arguments"]["text"]
        == result_message["content"]
        == LONG_TEXT
    )


def test_plan_uses_hash_joins_and_no_python_udfs(linked):
    plan = get_executed_plan(linked)
    assert "HashJoin" in plan and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", plan
    )


def test_handles_empty_input(spark):
    assert run_link_tool_calls(spark, []).isEmpty()
