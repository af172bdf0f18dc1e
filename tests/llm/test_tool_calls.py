"""Test tool-call linking on synthetic conversations."""

import json
import random

import pytest

from gridloom.errors import InputError
from gridloom.llm import json_values
from gridloom.llm.tool_calls import format_conversations
from tests.llm.corpus import collect_sorted, with_clashing_columns
from tests.support import make_df, without_broadcasts

MESSAGE_SCHEMA = """conv_id long, turn long, role string, text string,
    tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"""
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer", "maximum": 9}},
        "required": ["n"],
    },
    "now": {},
}


def make_tool_call_message(*calls: tuple, role: str = "assistant") -> dict:
    return {
        "role": role,
        "tool_calls": [dict(zip(("id", "name", "arguments"), call)) for call in calls],
    }


def make_tool_response(call_id: str | None, text: str = "ok") -> dict:
    return {"role": "tool", "tool_call_id": call_id, "text": text}


def make_ref_arguments(call_id: str) -> str:
    return json.dumps({"n": {"$ref": call_id}})


def make_messages_df(spark, *conversations: list[dict]):
    rows = [
        {"conv_id": conv_id, "turn": turn, **message}
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    return make_df(spark, MESSAGE_SCHEMA, rows[::-1])


def test_calls_are_topologically_sorted_and_followed_by_their_results(spark):
    messages = [
        {"role": "user", "text": 'é "1"\n'},
        make_tool_call_message(
            ("b", "add", make_ref_arguments("a")),
            ("a", "add", '{ "z": [1.50], "n": 2.0 }'),
        ),
        make_tool_response("b", "4"),
        {"role": "user", "text": "well?"},
        make_tool_response("a", "2"),
    ]
    messages_df = make_messages_df(spark, messages)
    (record,) = format_conversations(
        with_clashing_columns(messages_df.union(messages_df)), TOOLS
    ).collect()
    assert record.json == (
        '{"messages":[{"content":"é \\"1\\"\\n","role":"user"},{"content":"","role":"assistant","tool_calls":['
        '{"arguments":{"n":2,"z":[1.5]},"id":"a","name":"add"},'
        '{"arguments":{"n":{"$ref":"a"}},"id":"b","name":"add"}]},'
        '{"content":"2","role":"tool","tool_call_id":"a"},{"content":"4","role":"tool","tool_call_id":"b"},'
        '{"content":"well?","role":"user"}],"tools":[{"name":"add","parameters":'
        '{"properties":{"n":{"maximum":9,"type":"integer"}},"required":["n"],"type":"object"}}]}'
    )
    assert (
        record.n_messages,
        record.n_calls,
        record.n_linked_results,
        record.valid,
    ) == (5, 2, 2, True)


def test_reports_validation_errors_without_dropping_messages(spark):
    now_call = ("a", "now", None)
    cases = [
        (
            [],
            [
                make_tool_response("a"),
                make_tool_call_message(now_call),
                make_tool_call_message(("b", "add", make_ref_arguments("a"))),
                make_tool_response("b"),
            ],
        ),
        (["unanswered_call"], [make_tool_call_message(now_call)]),
        (["orphan_result"], [make_tool_response("a"), make_tool_response(None)]),
        (
            ["duplicate_result"],
            [
                make_tool_call_message(now_call),
                make_tool_response("a"),
                make_tool_response("a", "again"),
            ],
        ),
        (
            ["duplicate_call_id"],
            [
                make_tool_call_message(now_call),
                make_tool_call_message(now_call),
                make_tool_response("a"),
            ],
        ),
        (["missing_call_id"], [make_tool_call_message((None, "now", "{}"))]),
        (
            ["missing_call_id", "unknown_tool"],
            [{"role": "assistant", "tool_calls": [None]}],
        ),
        (
            ["unknown_tool"],
            [make_tool_call_message(("a", "other", "{}")), make_tool_response("a")],
        ),
        (
            ["malformed_arguments"],
            [make_tool_call_message(("a", "add", '{"n": ')), make_tool_response("a")],
        ),
        (
            ["invalid_arguments:maximum"],
            [
                make_tool_call_message(("a", "add", '{"n": 10}')),
                make_tool_response("a"),
            ],
        ),
        (
            ["cyclic_calls"],
            [
                make_tool_call_message(
                    ("a", "add", make_ref_arguments("b")),
                    ("b", "add", make_ref_arguments("a")),
                ),
                make_tool_response("a"),
                make_tool_response("b"),
            ],
        ),
        (
            ["unresolved_reference"],
            [
                make_tool_call_message(("b", "add", make_ref_arguments("a"))),
                make_tool_response("b"),
                make_tool_call_message(now_call),
                make_tool_response("a"),
            ],
        ),
        (
            ["misplaced_call"],
            [make_tool_call_message(now_call, role="user"), make_tool_response("a")],
        ),
        (
            ["missing_turn", "unknown_role"],
            [{"turn": None}, {"role": "user", "text": "x" * 10**6}],
        ),
    ]
    with without_broadcasts(spark):
        records = collect_sorted(
            format_conversations(
                make_messages_df(spark, *(messages for _, messages in cases)), TOOLS
            ),
            "conv_id",
        )
    assert [(row.problems, row.n_messages) for row in records] == [
        (problems, len(messages)) for problems, messages in cases
    ]
    assert all(
        json_values.to_canonical_json(json.loads(row.json)) == row.json
        for row in records
    )


def test_sparse_long_and_tied_conversations_are_split_only_above_max_messages(spark):
    sparse_turns = [{"turn": turn, "role": "user"} for turn in (1000, 2000)]
    user_messages = [{"role": "user", "text": str(n)} for n in range(996)]
    long_conversation = [
        make_tool_call_message(("a", "now", "")),
        *user_messages,
        make_tool_response("a"),
        make_tool_call_message(("b", "add", make_ref_arguments("a"))),
        make_tool_response("b"),
    ]
    tied_turns = [
        {"conv_id": None, "turn": 7, "role": "user", "text": str(n)}
        for n in range(1000)
    ]
    messages_df = make_messages_df(
        spark, sparse_turns * 200, long_conversation, tied_turns
    )
    unsplit_records = {
        row.conv_id: row for row in format_conversations(messages_df, TOOLS).collect()
    }
    assert {
        conv_id: (row.n_messages, row.valid) for conv_id, row in unsplit_records.items()
    } == {
        0: (2, True),
        1: (1000, True),
        None: (1000, True),
    }

    parts = collect_sorted(
        format_conversations(messages_df, TOOLS, max_messages=100), "part"
    )
    assert [row for row in parts if row.conv_id == 0] == [unsplit_records[0]]
    for conv_id in (1, None):
        conv_parts = [row for row in parts if row.conv_id == conv_id]
        assert [(row.part, row.n_messages, row.problems) for row in conv_parts] == [
            (n, 100, ["too_long"]) for n in range(10)
        ]
        assert (
            sum((json.loads(row.json)["messages"] for row in conv_parts), [])
            == json.loads(unsplit_records[conv_id].json)["messages"]
        )


def plain_linked(messages: list[dict]) -> tuple[list, bool]:
    """Return each message's text and call IDs in linked order, and whether all links are valid."""
    call_positions = {
        call["id"]: position
        for position, message in enumerate(messages)
        for call in message.get("tool_calls", ())
    }
    results = {
        m["tool_call_id"]: m
        for m in reversed(messages)
        if m.get("tool_call_id") in call_positions
    }
    linked = []
    valid = results.keys() == call_positions.keys()
    for position, message in enumerate(messages):
        if message in results.values():
            continue
        inputs = {
            call["id"]: json.loads(call["arguments"])["n"]
            for call in message.get("tool_calls", ())
        }
        pending, order = {
            call_id: argument and argument["$ref"]
            for call_id, argument in inputs.items()
        }, []
        valid &= message["role"] != "tool" and all(
            call_positions.get(dependency, position + 1) <= position
            for dependency in pending.values()
            if dependency
        )
        while ready := [
            call_id
            for call_id, dependency in pending.items()
            if dependency not in pending
        ]:
            order, pending = order + ready, {
                call_id: dependency
                for call_id, dependency in pending.items()
                if call_id not in ready
            }
        valid, order = valid and not pending, list(inputs) if pending else order
        linked += [
            (message.get("text", ""), order),
            *(
                (results[call_id]["text"], [])
                for call_id in order
                if call_id in results
            ),
        ]
    return linked, valid


def test_linking_matches_reference_on_random_conversations(spark):
    rng, conversations = random.Random(1), []
    for _ in range(300):
        call_ids, conversation = list("abcdef"[: rng.randint(1, 6)]), [
            {"role": "user", "text": "hello"}
        ]
        calls = [
            (
                call_id,
                "add",
                (
                    make_ref_arguments(rng.choice(call_ids))
                    if rng.random() < 0.3
                    else '{"n": 0}'
                ),
            )
            for call_id in call_ids
        ]
        conversation += [
            make_tool_call_message(*batch) for batch in (calls[:4], calls[4:]) if batch
        ]
        response_ids = [
            call_id for call_id in call_ids if rng.random() < 0.95
        ] + rng.choices("az", k=rng.random() < 0.2)
        conversation += [
            make_tool_response(call_id, f"result {n}")
            for n, call_id in enumerate(response_ids)
        ]
        conversations.append(rng.sample(conversation, len(conversation)))
    actual = []
    for row in collect_sorted(
        format_conversations(make_messages_df(spark, *conversations), TOOLS), "conv_id"
    ):
        messages = json.loads(row.json)["messages"]
        actual.append(
            (
                [
                    (m["content"], [call["id"] for call in m.get("tool_calls", ())])
                    for m in messages
                ],
                row.valid,
            )
        )
    assert (
        actual == list(map(plain_linked, conversations))
        and 50 < sum(valid for _, valid in actual) < 250
    )


def test_handles_missing_tool_columns_and_empty_input_but_rejects_unsupported_schema(
    spark,
):
    text_only_df = make_messages_df(spark, [{"role": "user"}]).select(
        "conv_id", "turn", "role", "text"
    )
    assert (
        format_conversations(text_only_df, {}).first().json
        == '{"messages":[{"content":"","role":"user"}],"tools":[]}'
    )
    assert format_conversations(text_only_df.limit(0), TOOLS).isEmpty()
    with pytest.raises(InputError, match="oneOf"):
        format_conversations(text_only_df, {"odd": {"items": {"oneOf": []}}})


@pytest.mark.parametrize(
    ("value", "schema", "broken"),
    [
        (True, {"type": "integer"}, ["type"]),
        (None, {"type": ["string", "null"], "minLength": 1}, []),
        (True, {"enum": [1, "x"]}, ["enum"]),
        (
            "ab",
            {"pattern": "^b", "maxLength": 1, "const": "c"},
            ["const", "maxLength", "pattern"],
        ),
        (
            [0, 1],
            {"items": {"exclusiveMinimum": 0}, "minItems": 3},
            ["exclusiveMinimum", "minItems"],
        ),
        (
            {"b": 1},
            {"required": ["a"], "additionalProperties": False},
            ["additionalProperties", "required"],
        ),
        (1.5, {"anyOf": [{"type": "integer"}, {"minimum": 2}]}, ["anyOf"]),
    ],
)
def test_reports_violated_schema_keywords(value, schema, broken):
    assert sorted(json_values.iter_schema_violations(value, schema)) == broken


@pytest.mark.parametrize(
    "text", ["NaN", "1e999", r'"\ud800"', "[" * 100_000, "{} {}"], ids=range(5)
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse_json(text)
