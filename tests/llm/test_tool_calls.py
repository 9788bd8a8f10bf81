"""The chat turns, tools and results in these tests are synthetic."""

from __future__ import annotations

import json
import math
import random
from decimal import Context, Decimal

import pytest
from pyspark.sql.functions import col, format_string, lit, parse_json, to_json

from liftwatch.llm.json_schema import schema_violations
from liftwatch.llm.queries import chat_records
from liftwatch.llm.strict_json import is_json, parse_canonical_json
from liftwatch.llm.tool_calls import CALL, RESULT, format_conversations, link_tool_calls
from liftwatch.settings import SEGMENT_ROWS
from tests.building import collect_rows
from tests.llm.corpus import create_df

pytestmark = pytest.mark.usefixtures("no_python_on_executors")

SCHEMA = "conv_id long, turn long, role string, text string, call_id string, tool string, depends_on array<string>"
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 1.5, None]},
        "hours": {
            "type": "array",
            "items": {"type": "object", "required": ["at"]},
            "minItems": 1,
            "maxItems": 2,
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_TOOL_SCHEMA, "free": {}}


def say(turn, text, role="user", conv=1):
    return conv, turn, role, text, None, None, None


def call(turn, call_id, *depends_on, tool="free", text="{}", conv=1):
    return conv, turn, CALL, text, call_id, tool, list(depends_on)


def result(turn, call_id, text="ok", conv=1):
    return conv, turn, RESULT, text, call_id, None, None


def test_validates_arguments_against_schema(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "unit": 1.50, "hours": [{"at": null}]}': [],
        '{"city": "Oslo", "days": 1e10, "unit": 15e-1}': ["$.days: maximum"],
        '{"city": "Oslo", "days": null, "unit": null}': [],
        '{"days": "2"}': ["$.city: required", "$.days: type"],
        '{"city": null, "days": 7.5}': [
            "$.city: type",
            "$.days: type",
            "$.days: maximum",
        ],
        '{"city": "o", "days": 0}': [
            "$.city: minLength",
            "$.city: pattern",
            "$.days: minimum",
        ],
        '{"city": "Bergen", "unit": "K", "x": 1}': [
            "$: additionalProperties",
            "$.city: maxLength",
            "$.unit: enum",
        ],
        '{"city": "Oslo", "hours": []}': ["$.hours: minItems"],
        '{"city": "Oslo", "hours": [{}, {}, 3]}': [
            "$.hours: maxItems",
            "$.hours[].at: required",
            "$.hours[]: type",
        ],
        "[1]": ["$: type"],
    }
    texts = create_df(spark, "text string", zip(cases))
    assert (
        dict(
            texts.select(
                "text", schema_violations(parse_json("text"), WEATHER_TOOL_SCHEMA)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations(parse_json("text"), {"oneOf": []})


def test_is_json_requires_exactly_one_valid_value(spark):
    valid = ["1", " null ", '"a]"', '{"a":[1,{}]}\n', r'"\ud83d\ude00 \\ud83d"']
    invalid = [
        None,
        "",
        "1 2",
        "1,2",
        "1] junk",
        "1} junk",
        '1,"b":2',
        '1,"b"]',
        "{}{}",
        "01",
        "NaN",
        r'"\ud83d"',
    ]
    actual = create_df(spark, "text string", zip(valid + invalid)).select(
        "text", is_json(col("text"))
    )
    assert dict(actual.collect()) == {
        **dict.fromkeys(valid, True),
        **dict.fromkeys(invalid, False),
    }


def test_canonicalizes_numbers_without_rounding(spark):
    rng = random.Random(1)

    def random_digits() -> str:
        return "".join(rng.choices("0001579", k=rng.choice([1, 2, 5, 20, 38])))

    def build_expected_json(number: str) -> str | None:
        fixed_point = f"{Decimal(number).normalize(Context(prec=99)) or Decimal(0):f}"
        return (
            f'{{"1e2":[{fixed_point}]}}'
            if len(fixed_point.lstrip("-0").replace(".", "")) <= 38
            else None
        )

    numbers = [
        "100",
        "100.0",
        "1e2",
        "1E+2",
        "1e-7",
        "0.0000001",
        "-0.0",
        "0e999",
        "1e37",
        "1e38",
        "1e-38",
        "1e-39",
    ]
    for _ in range(500):
        fraction = rng.choice(["", f".{random_digits()}"])
        exponent = rng.choice(["", f"e{rng.randint(-45, 45)}"])
        numbers.append(
            f"{rng.choice(['', '-'])}{int(random_digits())}{fraction}{exponent}"
        )
    text = format_string('{ "1e2": [%s] }', "number")
    actual = create_df(spark, "number string", zip([*numbers, "1e99999999999"])).select(
        "*", to_json(parse_canonical_json(text))
    )
    assert dict(actual.collect()) == {
        **{number: build_expected_json(number) for number in numbers},
        "1e99999999999": None,
    }


def plain_linker(rows: list[tuple]) -> list[tuple]:
    """Return the expected (role, call_id, problems) for each message of one conversation, in order.

    Assumes that no two calls share both a call ID and a turn.
    """
    calls = {}
    for row in sorted(row for row in rows if row[2] == CALL):
        calls.setdefault(row[4], row)

    def get_depth(call_id: str, visited: tuple = ()) -> float:
        same_turn_deps = [
            dep
            for dep in calls[call_id][6]
            if dep in calls and calls[dep][1] == calls[call_id][1]
        ]
        return (
            math.inf
            if call_id in visited
            else max(
                (1 + get_depth(dep, (*visited, call_id)) for dep in same_turn_deps),
                default=0,
            )
        )

    def find_problems(role: str, call_id: str | None) -> list[str]:
        if role != CALL:
            return ["no_call"] * (role == RESULT and call_id not in calls)
        roles, (_, turn, *_, depends_on) = [
            row[2] for row in rows if row[4] == call_id
        ], calls[call_id]
        checks = {
            "no_result": RESULT not in roles,
            "several_results": roles.count(RESULT) > 1,
            "reused_call_id": roles.count(CALL) > 1,
            "unknown_dependency": any(dep not in calls for dep in depends_on),
            "later_dependency": any(
                dep in calls and calls[dep][1] > turn for dep in depends_on
            ),
            "cyclic_dependency": get_depth(call_id) == math.inf,
        }
        return [name for name, failed in checks.items() if failed]

    def sort_key(row: tuple) -> tuple:
        _, turn, role, _, call_id, *_ = row
        effective_turn = (
            calls[call_id][1] if role == RESULT and call_id in calls else turn
        )
        return (
            effective_turn,
            bool(call_id),
            get_depth(call_id) if call_id in calls else 0,
            call_id or "",
            role == RESULT,
            turn,
        )

    return [
        (row[2], row[4], find_problems(row[2], row[4]))
        for row in sorted(rows, key=sort_key)
    ]


def test_random_conversations_match_reference_linker(spark):
    """Turns with more than four links are sorted across tasks; smaller turns are sorted within a single row."""
    rng, conversations = random.Random(2), []
    for conv in range(150):
        ids = "abcdefgh"[: rng.randint(2, 8)]
        call_keys = {(rng.choice([1, 1, 1, 2]), rng.choice(ids)) for _ in range(10)}
        rows = [
            call(turn, call_id, *rng.choices(f"{ids}z", k=rng.randrange(3)), conv=conv)
            for turn, call_id in sorted(call_keys)
        ]
        rows += [
            result(rng.randrange(4), rng.choice(ids), str(i), conv) for i in range(6)
        ]
        conversations.append(
            [*rows, *(say(turn, "hello", conv=conv) for turn in range(3))]
        )
    linked = link_tool_calls(
        create_df(spark, SCHEMA, sum(conversations, []) * 2), TOOLS, turn_links=4
    )
    actual = collect_rows(linked, "conv_id", "position", "role", "call_id", "problems")
    assert [row[2:] for row in actual] == sum(map(plain_linker, conversations), [])


def test_job_count_is_independent_of_chain_length_and_texts_are_shuffled_once(spark):
    def count_jobs(length: int) -> int:
        spark.sparkContext.setJobGroup(group := f"chain of {length}", "")
        chain = [call(1, f"{i:03}", f"{i + 1:03}") for i in range(length)]
        [record] = (
            records := format_conversations(create_df(spark, SCHEMA, chain), {})
        ).collect()
        assert [
            message["call_id"] for message in json.loads(record.json)["messages"]
        ] == [row[4] for row in reversed(chain)]
        plan = (
            records._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("Initial Plan")[0]
        )
        assert plan.count("Exchange hashpartitioning") == 1
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    # With adaptive query execution, the job count varies by one or two depending on stage completion order.
    assert count_jobs(200) <= count_jobs(3) + 3


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    rows = [
        *(
            say(0, "question"),
            say(1, "let me see", "assistant"),
            say(2, "answer", "assistant"),
        ),
        *(
            call(1, "a", "b", "d"),
            call(1, "b", "d"),
            call(1, "c"),
            call(1, "d"),
            call(4, "e", "a"),
        ),
        *(
            result(3, "a"),
            result(1, "b"),
            result(0, "c"),
            result(9, "d"),
            result(4, "e"),
            result(1, "a", conv=2),
        ),
    ]
    linked = collect_rows(
        link_tool_calls(create_df(spark, SCHEMA, rows), TOOLS),
        "conv_id",
        "position",
        "json",
        "problems",
    )
    messages = [json.loads(text) for _, _, text, _ in linked]
    assert [row[:2] for row in linked] == [
        *((1, position) for position in range(1, 14)),
        (2, 1),
    ]
    order = [message.get("call_id") or message["content"] for message in messages]
    assert order == ["question", "let me see", *"ccddbbaa", "answer", *"ee", "a"]
    assert [(message["role"], message["tool"]) for message in messages[2:10]] == [
        (CALL, "free"),
        (RESULT, "free"),
    ] * 4
    assert [problems for *_, problems in linked] == [*[[]] * 13, ["no_call"]]


def test_reports_every_problem_without_dropping_messages(spark):
    calls_by_problem = {
        "unknown_tool": [call(1, "t", tool="lost"), call(1, "u", tool=None)],
        "invalid_json": [
            call(1, "j", text='{"a":'),
            call(1, "k", text=None),
            call(1, "l", text='{"a":1,"a":2}'),
        ],
        "number_out_of_range": [
            call(1, "m", text="[1e999]"),
            call(1, "n", text="7" * 42),
        ],
        "$.city: required": [call(1, "w", tool="weather")],
        "cyclic_dependency": [
            call(1, "a", "b"),
            call(1, "b", "a"),
            call(1, "c", "a"),
            call(1, "d", "d"),
        ],
        "unknown_dependency": [call(1, "e", "nowhere", None)],
        "later_dependency": [call(1, "f", "r")],
        "reused_call_id": [call(2, "r"), call(3, "r")],
        "several_results": [call(1, "s")],
    }
    calls_by_problem["invalid_json"] += [
        call(1, "h", text='{"a":1} trailing junk'),
        call(1, "i", text='{"a":1}{"b":2}'),
    ]
    expected = [
        (row[4], [problem])
        for problem, rows in calls_by_problem.items()
        for row in rows
    ]
    rows = [row for calls in calls_by_problem.values() for row in calls] + [
        result(5, call_id) for call_id, _ in expected
    ]
    rows += [result(5, "s", "again"), call(1, "z")]
    linked = link_tool_calls(create_df(spark, SCHEMA, rows), TOOLS).filter(
        col("role") == CALL
    )
    assert collect_rows(linked, "call_id", "problems") == [
        *sorted(expected),
        ("z", ["no_result"]),
    ]
    unparsed_arguments = {
        row[4]: row[3]
        for row in calls_by_problem["invalid_json"]
        + calls_by_problem["number_out_of_range"]
    }
    contents = {
        call_id: json.loads(text).get("content")
        for call_id, text in collect_rows(linked, "call_id", "json")
    }
    assert contents.items() >= unparsed_arguments.items()


def test_edge_case_rows_produce_canonical_records(spark):
    long_text = "word " * 400_000
    arguments = '{ "b": [1.50, {"z": null, "y": "\\u00e9"}],\n "a": true }'
    rows = [
        say(None, 'last "one"\n'),
        *[call(1, "x", text=arguments)] * 2,
        result(1, "x", ""),
        say(0, None, None),
    ]
    rows += [say(0, "tie", conv=2), say(0, long_text, "assistant", conv=2)]
    rows += [call(0, "x", conv=None), result(0, None, conv=3)]
    messages = create_df(spark, SCHEMA, rows).withColumns(
        {name: lit(7) for name in ("position", "json", "depth")}
    )
    call_without_result = '{"arguments":{},"call_id":"x","problems":["no_result"],"role":"tool_call","tool":"free"}'
    assert collect_rows(format_conversations(messages, TOOLS)) == [
        (
            *(1, 0, 4, 1, 0),
            '{"messages":[{},{"arguments":{"a":true,"b":[1.5,{"y":"é","z":null}]},"call_id":"x","role":"tool_call",'
            '"tool":"free"},{"call_id":"x","content":"","role":"tool_result","tool":"free"},'
            '{"content":"last \\"one\\"\\n","role":"user"}]}',
        ),
        (
            2,
            0,
            2,
            0,
            0,
            '{"messages":[{"content":"'
            + long_text
            + '","role":"assistant"},{"content":"tie","role":"user"}]}',
        ),
        (
            3,
            0,
            1,
            0,
            1,
            '{"messages":[{"content":"ok","problems":["no_call"],"role":"tool_result"}]}',
        ),
        (None, 0, 1, 1, 1, f'{{"messages":[{call_without_result}]}}'),
    ]


def test_splits_long_conversation_into_ordered_parts(spark, configure):
    configure(SEGMENT_ROWS, 50)
    rows = [*(say(turn, str(turn)) for turn in range(450)), say(0, "0", conv=2)]
    parts = collect_rows(
        format_conversations(create_df(spark, SCHEMA, rows), {}, part_messages=200)
    )
    assert [part[:3] for part in parts] == [
        (1, 0, 200),
        (1, 1, 200),
        (1, 2, 50),
        (2, 0, 1),
    ]
    assert [
        int(message["content"])
        for *_, text in parts
        for message in json.loads(text)["messages"]
    ] == [*range(450), 0]


def test_keeps_call_and_result_in_same_part(spark, configure):
    """Conversation 1 has a call at message 8, conversation 2 is one long turn, and 3 is one call with many results."""
    configure(SEGMENT_ROWS, 20)
    rows = [
        *(say(turn, "hello") for turn in [*range(7), 8]),
        call(7, "a"),
        result(9, "a"),
        say(0, "hello", conv=2),
    ]
    rows += [
        row
        for i in range(99)
        for row in (call(0, str(i), conv=2), result(1, str(i), conv=2))
    ]
    rows += [call(0, "a", conv=3), *(result(0, "a", str(i), conv=3) for i in range(19))]
    parts = collect_rows(
        format_conversations(
            create_df(spark, SCHEMA, rows), TOOLS, part_messages=8
        ).drop("json")
    )
    assert parts[:2] == [(1, 0, 9, 1, 0), (1, 1, 1, 0, 0)]
    assert parts[2:-3] == [
        (2, 0, 9, 4, 0),
        *((2, part, 8, 4, 0) for part in range(1, 24)),
        (2, 24, 6, 3, 0),
    ]
    assert parts[-3:] == [(3, 0, 8, 1, 1), (3, 1, 8, 0, 8), (3, 2, 4, 0, 4)]


def test_job_reads_messages_table_and_tool_schema_file(spark, tmp_path):
    (tmp_path / "tools.json").write_text(json.dumps(TOOLS))
    messages = create_df(spark, SCHEMA, [call(1, "a", tool="weather"), result(1, "a")])
    messages.drop("depends_on").write.parquet(f"{tmp_path}/chats.parquet")
    [record] = chat_records(
        spark, str(tmp_path), table="chats", tools_path=f"{tmp_path}/tools.json"
    ).collect()
    assert [
        message.get("problems") for message in json.loads(record.json)["messages"]
    ] == [["$.city: required"], None]


def test_empty_input_produces_no_records(spark):
    assert format_conversations(create_df(spark, SCHEMA, []), TOOLS).count() == 0
