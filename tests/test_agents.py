from dataclasses import replace

import pytest

from ragloom.functions.tools import Tool
from ragloom.models import offline
from ragloom.models.chat import ChatModel, ToolCall
from ragloom.operators.agents import (
    Agent,
    FunctionTool,
    RetrieverTool,
    run_agents,
    build_sequential_team,
    build_supervised_team,
)
from ragloom.operators.retrievers import KeywordRetriever
from ragloom.queries import prediction
from tests.support import read_rows, collect_sorted_tuples

# The conversations in this module are synthetic test data.


def make_named_agent(name):
    return Agent(
        name, ChatModel(lambda request: f"{name} after {len(request.messages)}")
    )


def test_tools_run_in_order_and_errors_are_returned_to_model(frame):
    def invert(number: int) -> float:
        """Return the reciprocal of a number."""
        return 1 / number

    def model(request):
        system, question, *history = request.messages
        assert system["content"] == "Be brief." and [
            tool["name"] for tool in request.tools
        ] == ["invert"]
        if question["content"] == "crash":
            raise TimeoutError("no reply")
        if history and question["content"] != "forever":
            return " | ".join(
                f"{message['status']} {message['content']}" for message in history[1:]
            )
        return [
            ToolCall("invert", {"number": 4}),
            ToolCall("invert", {"number": 0}),
            ToolCall("absent", {}),
        ]

    agent = Agent(
        "solo",
        ChatModel(model),
        [FunctionTool(Tool.from_function(invert))],
        "Be brief.",
        max_rounds=3,
    )
    result_df = run_agents(
        frame("question string", [("once",), ("forever",), ("crash",)]), [agent]
    )
    answer = "success 0.25 | error ZeroDivisionError: division by zero | error there is no such tool"
    assert collect_sorted_tuples(
        result_df,
        "question",
        "outcome",
        "answer",
        "error",
        "n_model_calls",
        "n_tool_calls",
    ) == [
        ("crash", "model_error", None, "TimeoutError: no reply", 0, 0),
        ("forever", "step_limit", None, None, 4, 9),
        ("once", "answered", answer, None, 2, 3),
    ]


def test_agent_can_answer_after_ten_tool_rounds(frame):
    def model(request):
        return "done" if len(request.messages) == 21 else [ToolCall("look", {})]

    result_df = run_agents(
        frame("question string", [("slow",)]), [Agent("patient", ChatModel(model))]
    )
    assert collect_sorted_tuples(result_df, "outcome", "answer", "n_tool_calls") == [
        ("answered", "done", 10)
    ]


def test_supervisor_delegates_and_returns_final_answer(frame, table):
    chunks = table("doc_chunks", [(1, "r", None, "ships sail"), (2, "r", None, "x")])
    retriever = KeywordRetriever.over(chunks, num_results=1)
    model = ChatModel(offline.keyword_agent)
    team = build_supervised_team(
        Agent("lead", model),
        [
            Agent("research", model, [RetrieverTool(retriever)]),
            make_named_agent("idle"),
        ],
    )
    [row] = run_agents(frame("question string", [("Ships?",)]), team).collect()
    assert (row.agent, row.answer) == ("lead", "ships sail")
    expected_names = [
        None,
        "lead",
        "transfer_to_research",
        "research",
        "vector_search_retriever",
        "research",
        "lead",
    ]
    assert [message.name for message in row.messages] == expected_names
    assert row.messages[4].tool_call_id == row.messages[3].tool_calls[0].id


def test_sequential_and_routed_teams(frame):
    questions = frame(
        "question string",
        [("SEARCH my billing history",), ("some research",), ("hello",)],
    )
    team = [make_named_agent("billing"), make_named_agent("search")]
    assert set(
        collect_sorted_tuples(
            run_agents(questions, build_sequential_team(team)), "answer"
        )
    ) == {("search after 2",)}
    routed = dict(
        collect_sorted_tuples(
            run_agents(questions, team, routed=True), "question", "agent"
        )
    )
    assert routed == {
        "SEARCH my billing history": "billing",
        "some research": "search",
        "hello": "billing",
    }


def test_rejects_invalid_team(frame):
    for team in (
        [],
        [make_named_agent("twin")] * 2,
        [replace(make_named_agent("a"), then="b")],
        [replace(make_named_agent("a"), then="a")],
    ):
        with pytest.raises(ValueError, match="team"):
            run_agents(frame("question string", []), team)


@pytest.mark.parametrize(
    ("query", "calls_per_tool"),
    [(prediction.batch_tool_loop, 1), (prediction.supervised_tool_loop, 2)],
)
def test_every_golden_question_is_answered_from_corpus(
    spark, folder, query, calls_per_tool
):
    questions = {
        (row["inputs"] or {}).get("question") for row in read_rows(folder, "golden_set")
    } - {None}
    first_sentences = tuple(
        row["content"].partition(". ")[0]
        for row in read_rows(folder, "doc_chunks")
        if row["content"]
    )
    rows = query(spark, folder).collect()
    assert sorted(row.question for row in rows) == sorted(questions)
    for row in rows:
        assert row.outcome == "answered" and row.answer.lstrip("\n").startswith(
            first_sentences
        )
        assert row.n_tool_calls == calls_per_tool * (
            1 + ("summarize" in row.question.lower())
        )


def test_each_branch_uses_only_its_own_tools_index_and_columns(spark, folder):
    chunks = {row["id"]: row for row in read_rows(folder, "doc_chunks")}
    questions = {
        (row["inputs"] or {}).get("question") for row in read_rows(folder, "golden_set")
    } - {None}
    rows = prediction.routed_tool_loop(spark, folder).collect()
    assert sorted(row.question for row in rows) == sorted(questions)
    for row in rows:
        question_lower = row.question.lower()
        assert row.branch == next(
            (
                name
                for name in ("billing", "search", "account")
                if name in question_lower
            ),
            "billing",
        )
        retriever, n_hits = {
            "billing": ("guides", 5),
            "search": ("api", 3),
            "account": ("support", 2),
        }[row.branch]
        code_tools = ["execute_python_code"] * (
            row.branch == "billing" and "calculate" in question_lower
        )
        text_tools = [
            name for name in ("summarize", "translate") if name in question_lower
        ]
        assert row.tool_names == [
            f"{row.branch}_{retriever}_retriever",
            *code_tools,
            *text_tools,
        ]
        assert (row.status, row.n_errors, row.n_hits) == ("answered", 0, n_hits)
        assert [chunks[chunk_id]["retriever"] for chunk_id in row.chunk_ids] == [
            retriever
        ] * n_hits
        assert row.urls == (
            None
            if row.branch == "billing"
            else [chunks[chunk_id]["url"] for chunk_id in row.chunk_ids]
        )
