import json
import random
from dataclasses import replace

import pytest

from ragloom.functions import payloads
from ragloom.operators import traces
from tests.support import get_executed_plan, sort_rows, collect_sorted_tuples

# All payloads in this module, including the malformed ones, are synthetic test data.
NON_JSON_PAYLOADS = [
    "12 monkeys",
    '{"a":1} x',
    '{"a":1}]',
    "1,2",
    "[1] [2]",
    "{'a':1}",
    '{"input":[',
    " ",
    "NaN",
    " plain\n",
]
UNKNOWN_PAYLOADS = [
    '{"x":1}',
    '{"input":null}',
    "[]",
    '"quoted"',
    "12",
    '[{"role":"User","type":"Message","content":"a"}]',
]
EMPTY_PAYLOADS = [None, "", "null", " null "]
NO_MESSAGE_CASES = {
    **{raw: ("text", raw) for raw in NON_JSON_PAYLOADS},
    **{raw: ("unknown", raw) for raw in UNKNOWN_PAYLOADS},
    **dict.fromkeys(EMPTY_PAYLOADS, ("none", None)),
}


def parse_payloads(frame, parser, raw_payloads):
    return dict(
        collect_sorted_tuples(
            payloads.with_parsed_payloads(
                frame("raw string", zip(raw_payloads)), reading=(parser, "raw")
            )
        )
    )


def test_parses_questions(frame):
    expected = NO_MESSAGE_CASES | {
        '[{"role":"system"},{"role":"user","content":" a "},{"role":"user","content":"b"}]': (
            "list",
            "a",
        ),
        '{"input":[{"role":"user","content":[{"text":"a"},3,{},["x"],{"text":"b"}]}]}': (
            "input",
            "a  b",
        ),
        '{"input":[],"messages":[{"role":"user","content":"m"}]}': ("messages", "m"),
        '{"messages":[{"role":"user","content":"m"}],"input":["x",{"role":"user","content":"i"}]}': (
            "input",
            "i",
        ),
        '{"input":{"role":"user","content":"i"},"messages":[{"role":"user","content":7}]}': (
            "messages",
            "7",
        ),
        '[{"role":"user"},{"role":"user","content":"later"}]': ("list", None),
        '[{"role":"user","content":null}]': ("list", None),
        '[{"role":"user","content":[]}]': ("list", None),
        '[{"role":"user","content":"\\u00a0\\n"}]': ("list", None),
        '[{"role":"user","content":{"a": [true, "b"]}}]': ("list", '{"a":[true,"b"]}'),
        '[{"role":"user","content":"[{\\"text\\":\\"a\\"}]"}]': (
            "list",
            '[{"text":"a"}]',
        ),
        '[{"role":"user","content":"a","content":"b"}]': ("list", "b"),
    }
    assert parse_payloads(frame, payloads.QUESTION, expected) == expected


def test_parses_answers(frame):
    expected = NO_MESSAGE_CASES | {
        '[{"type":"function_call"},{"type":"message","content":"a"},{"type":"message","content":"b"}]': (
            "list",
            "a",
        ),
        '{"output":[{"type":"message","content":"o"}],"choices":[{"message":{"content":"c"}}]}': (
            "output",
            "o",
        ),
        '{"output":[],"choices":[{"message":{"content":[{"text":"c"},{"text":"d"}]}}]}': (
            "choices",
            "c d",
        ),
        '{"choices":[{},{"message":{"content":"second"}}]}': ("choices", None),
        '{"choices":[null]}': ("choices", None),
        '{"choices":[]}': ("unknown", '{"choices":[]}'),
    }
    assert parse_payloads(frame, payloads.ANSWER, expected) == expected


def test_parses_messages(frame):
    expected = {
        '[{"role":"System","content":" s "},7,{"role":1},{"role":"user"}]': (
            ("System", " s "),
            ("user", None),
        ),
        '{"input":[{"type":"call"}],"messages":[{"role":"user","content":[]}]}': (
            ("user", ""),
        ),
        "12 monkeys": (("user", "12 monkeys"),),
        **dict.fromkeys(['{"x":1}', "[]", *EMPTY_PAYLOADS]),
    }
    assert parse_payloads(frame, payloads.MESSAGES, expected) == expected


def random_json(rng, depth=5):
    sample = rng.random()
    if depth == 0 or sample < 0.15:
        return rng.choice(
            [
                None,
                True,
                7,
                -2.5,
                100.0,
                -0.0,
                "",
                " a\xa0",
                "user",
                '["quoted"]',
                "\U0001f642",
            ]
        )
    if sample < 0.55:
        return [random_json(rng, depth - 1) for _ in range(rng.randrange(4))]
    fields = {
        name: random_json(rng, depth - 1)
        for name in rng.sample(["content", "input", "messages", "text"], 2)
    }
    return fields | {"role": rng.choice(["user", "user", "system", ["user"], None])}


def reference_extract_question(raw):
    try:
        payload = json.loads(raw or "null")
    except ValueError:
        return "text", raw
    fields = payload if isinstance(payload, dict) else {}
    for shape, entries in (
        ("list", payload),
        ("input", fields.get("input")),
        ("messages", fields.get("messages")),
    ):
        for entry in entries if isinstance(entries, list) else ():
            if isinstance(entry, dict) and entry["role"] == "user":
                content = entry.get("content")
                parts = content if isinstance(content, list) else [{"text": content}]
                texts = [
                    to_compact_json(part.get("text"))
                    for part in parts
                    if isinstance(part, dict)
                ]
                return shape, " ".join(texts).strip() or None
    return ("none", None) if payload is None else ("unknown", raw)


def to_compact_json(value):
    if value is None or isinstance(value, str):
        return value or ""
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def test_random_requests_match_python_reference_parser(frame):
    rng = random.Random(0)
    valid = [
        json.dumps(random_json(rng), indent=rng.choice([None, 1])) for _ in range(2000)
    ]
    corrupted = [
        raw[: rng.randrange(len(raw) + 1)] + rng.choice(["", "]", "}", ",1", " x"])
        for raw in valid
    ]
    expected = {raw: reference_extract_question(raw) for raw in valid + corrupted}
    assert parse_payloads(frame, payloads.QUESTION, expected) == expected


def test_flatten_records_reason_for_dropped_traces(table):
    rows = [
        ("a", 1, "OK", "q", "r"),
        ("b", 1, "OK", "null", "r"),
        ("c", 1, "OK", "q", ""),
        ("d", 2**62, "OK", "q", "r"),
    ]
    flattened_df = traces.flatten(table("raw_traces", rows * 2))
    assert collect_sorted_tuples(traces.complete(flattened_df), "trace_id") == [("a",)]
    assert collect_sorted_tuples(traces.dropped(flattened_df)) == [
        ("b", "no_question"),
        ("c", "no_response"),
        ("d", "no_time"),
    ]


def test_non_string_content_preserves_original_json_literal(frame):
    literals = ["100.0", "-0.0", "-0", "1E5", "1" * 1200, '{"b":1.50,"a":[2,{}]}']
    requests = {
        f'[{{"role":"user","content":{literal}}}]': ("list", literal)
        for literal in literals
    }
    assert parse_payloads(frame, payloads.QUESTION, requests) == requests
    outputs = {
        json.dumps({"content": f'{{"value": {value}}}'}): (None, None, None, value)
        for value in literals
    }
    assert parse_payloads(frame, payloads.TOOL_OUTPUT, outputs) == outputs


def test_parses_payloads_exceeding_spark_size_and_nesting_limits(frame):
    def make_request(extra):
        return f'{{"input":[{{"role":"user","content":"hi"}}],"extra":{extra}}}'

    deeply_nested = "[" * 50_000 + '"]"' + "]" * 50_000
    valid = [make_request(json.dumps("x" * 21_000_000)), make_request(deeply_nested)]
    invalid = [
        make_request(deeply_nested[:-1]),
        make_request(deeply_nested.replace('"]"', "NaN")),
        make_request(f"[NaN,{deeply_nested}]"),
        make_request(deeply_nested) + "]",
    ]
    expected = {
        **dict.fromkeys(valid, ("input", "hi")),
        **{raw: ("text", raw) for raw in invalid},
    }
    expected[f'[{{"role":"user","content":{{"a":{deeply_nested}}}}}]'] = (
        "list",
        f'{{"a":{deeply_nested}}}',
    )
    assert parse_payloads(frame, payloads.QUESTION, expected) == expected


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "raw_traces",
            {"QUESTION": "request", "MESSAGES": "request", "ANSWER": "response"},
        ),
        (
            "trace_spans",
            {"QUERY": "inputs", "RESULTS": "outputs", "TOOL_OUTPUT": "outputs"},
        ),
    ],
)
def test_python_fallback_matches_jvm_parser(spark, folder, name, columns):
    parse_specs = {
        parser: (getattr(payloads, parser), column)
        for parser, column in columns.items()
    }
    parsed_rows = (
        payloads.with_parsed_payloads(
            spark.read.parquet(f"{folder}/{name}.parquet"), **parse_specs
        )
        .toArrow()
        .to_pylist()
    )
    for output_column, (parser, column) in parse_specs.items():
        rows = [row for row in parsed_rows if row[column]]
        python_results = [
            (
                row[column],
                parser.in_python(row[column], payloads._try_load_json(row[column])),
            )
            for row in rows
        ]
        assert sort_rows(
            (row[column], row[output_column]) for row in rows
        ) == sort_rows(python_results)


def test_payloads_are_parsed_once_and_typical_ones_skip_python_fallback(
    spark, folder, frame
):
    plan = get_executed_plan(
        traces.complete(
            traces.flatten(spark.read.parquet(f"{folder}/raw_traces.parquet"))
        )
    )
    assert plan.count("parseJson") == 2 and "assessments" not in plan
    typical_payloads = [
        *NO_MESSAGE_CASES,
        "long plain text " * 100,
        '[{"role":"user","content":[{"text":"a"},{"text":7}]}]',
    ]
    assert len(
        parse_payloads(
            frame, replace(payloads.QUESTION, in_python=None), typical_payloads
        )
    ) == len(typical_payloads)
