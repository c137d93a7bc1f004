import pytest

from ragloom.functions.tools import Tool, deploy_tools
from ragloom.models.chat import ChatModel
from ragloom.operators import tool_usage
from ragloom.plans.evaluation import score_tool_usage
from ragloom.plans.prediction import judge_tool_requirements
from ragloom.queries.tool_usage import EXAMPLE_TOOLS, judge_required_tools
from tests.builders import make_judged_trace, make_tool_span
from tests.support import read_rows, collect_sorted_tuples

CODE_TOOL_NAME = "execute_python_code"
# Trace ID -> (required tools, calls as (tool, status, value), expected (correct, incorrect, failed, missing) counts).
CASES = {
    "idle": ([], [], (0, 0, 0, 0)),
    "right": (["summarize"], [("summarize", "success", "")], (1, 0, 0, 0)),
    "twice": (["summarize"], [("summarize", "success", "")] * 2, (1, 1, 0, 0)),
    "retried": (
        ["summarize"],
        [("summarize", "error", ""), ("summarize", "success", "")],
        (1, 1, 1, 0),
    ),
    "no status": (["summarize"], [("summarize", None, "")], (1, 0, 1, 0)),
    "wrong": (["summarize"], [("translate", "success", "")], (0, 1, 0, 1)),
    "prefixed": (["summarize"], [("main__summarize", "success", "")], (0, 1, 0, 1)),
    "code fails": (
        [CODE_TOOL_NAME],
        [(CODE_TOOL_NAME, "success", "x: Python code execution failed")],
        (1, 0, 1, 0),
    ),
    "code works": ([CODE_TOOL_NAME], [(CODE_TOOL_NAME, "error", 42)], (1, 0, 0, 0)),
}


def test_tool_calls_are_classified_and_counted(warehouse, table):
    judged_traces = [
        make_judged_trace(trace_id, required)
        for trace_id, (required, _, _) in CASES.items()
    ]
    traces_df = table("raw_traces", [*judged_traces, {"request_id": "unjudged"}] * 2)
    tool_spans = [
        make_tool_span(trace_id, i, *call)
        for trace_id, (_, calls, _) in CASES.items()
        for i, call in enumerate(calls)
    ]
    tool_spans += [
        make_tool_span("unjudged", 0, "summarize"),
        make_tool_span("orphan", 0, "summarize"),
    ]
    spans_df = table("trace_spans", tool_spans * 2)

    comparison_df = tool_usage.compare_tool_usage(traces_df, spans_df)
    totals_df = comparison_df.groupBy("trace_id").sum(
        "n_correct", "n_incorrect", "n_failed", "n_missing"
    )
    assert collect_sorted_tuples(totals_df) == sorted(
        (trace_id, *counts) for trace_id, (*_, counts) in CASES.items() if any(counts)
    )

    feedback_df = score_tool_usage(warehouse, traces_df, spans_df)
    expected = [
        (trace_id, sum(counts[1:]), not any(counts[1:]))
        for trace_id, (*_, counts) in CASES.items()
    ]
    assert collect_sorted_tuples(
        feedback_df, "trace_id", "mistakes", "passed"
    ) == sorted([*expected, ("unjudged", None, None)])
    assert set(collect_sorted_tuples(feedback_df, "source_type", "source_id")) == {
        ("LLM_JUDGE", "tool_usage_scorer")
    }


def test_judge_required_tools(spark, folder):
    keywords = dict(
        zip(tool_usage.TOOL_CATALOGUE, ["calculate", "summarize", "translate", "docs"])
    )
    questions = {
        (row["inputs"] or {}).get("question") for row in read_rows(folder, "golden_set")
    } - {None}
    rows = collect_sorted_tuples(judge_required_tools(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (question, tool) for question in questions for tool in keywords
    )
    for question, tool, prompt, score, required in rows:
        expected_parts = (
            question,
            tool,
            tool_usage.TOOL_CATALOGUE[tool],
            "[[required]]",
            "[[not_required]]",
        )
        assert all(part in prompt for part in expected_parts)
        assert score == required == (keywords[tool] in question.lower())


def test_judge_errors_produce_null_verdicts(warehouse, frame):
    def fake_judge(request):
        return {"yes": "[[required]]", "vague": "perhaps"}[
            request.messages[0]["content"].split()[-1]
        ]

    questions_df = frame("question string", [("yes",), ("vague",), ("crash",)])
    verdicts_df = judge_tool_requirements(
        warehouse, questions_df, ChatModel(fake_judge), {"weather": "Gives a forecast."}
    )
    expected = [
        ("crash", None, "KeyError: 'crash'"),
        ("vague", None, "the reply holds no label"),
        ("yes", True, None),
    ]
    assert (
        collect_sorted_tuples(verdicts_df, "question", "required", "error") == expected
    )


def test_deploy_registers_only_marked_tools(spark):
    assert deploy_tools(spark, EXAMPLE_TOOLS) == ["word_count", "first_words"]
    assert not spark.catalog.functionExists("title_case")


def test_deploy_replaces_existing_tool_with_same_name(spark):
    def repeat_text(text: str, times: int) -> str:
        """Repeats a text."""
        return text * times

    python_tool = Tool.from_function(repeat_text)
    assert (python_tool.parameters, python_tool.description) == (
        {"text": "string", "times": "bigint"},
        "Repeats a text.",
    )
    sql_tool = Tool(
        "repeat_text",
        "Only pretends to.",
        python_tool.parameters,
        "string",
        "text || '*' || times",
    )
    for tool, expected in (
        (python_tool, "abab"),
        (sql_tool, "ab*2"),
        (python_tool, "abab"),
    ):
        deploy_tools(spark, [tool])
        assert spark.sql("SELECT repeat_text('ab', 2)").first()[0] == expected


def test_tool_rejects_missing_type_hints_and_invalid_names():
    def untyped(text) -> str:
        """Stub tool whose parameter has no type hint."""

    with pytest.raises(TypeError, match="text"):
        Tool.from_function(untyped)
    with pytest.raises(ValueError):
        Tool("x`; DROP", "Has an unsafe name.", {}, "int", "1")
