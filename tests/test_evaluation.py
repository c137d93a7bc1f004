import re
from statistics import mean

import pytest
from pyspark.sql import functions as F

from ragloom.functions.tools import Tool
from ragloom.models import offline
from ragloom.models.chat import ChatModel, ToolCall
from ragloom.operators import judging, prediction, scoring
from ragloom.operators.agents import Agent, FunctionTool, RetrieverTool
from ragloom.operators.retrievers import KeywordRetriever
from ragloom.plans import evaluation
from ragloom.queries.evaluation import evaluate_agent, evaluate_tool_agent
from tests.brute_force import words
from tests.builders import make_judged_trace, make_retriever_span
from tests.support import (
    SimulatedCrash,
    at,
    get_executed_plan,
    read_rows,
    collect_sorted_tuples,
)


def test_evaluate_agent(spark, folder):
    contents = {
        row["id"]: row["content"]
        for row in read_rows(folder, "doc_chunks")
        if row["content"] is not None
    }
    words_by_chunk = {
        chunk_id: words(content) for chunk_id, content in contents.items()
    }
    questions = {
        (row["inputs"] or {}).get("question") for row in read_rows(folder, "golden_set")
    }
    questions |= {row["request"] for row in read_rows(folder, "eval_questions")}
    rows = collect_sorted_tuples(evaluate_agent(spark, folder))
    assert [row[0] for row in rows] == sorted(questions - {None})

    hit_overlaps, corpus_overlaps = [], []
    for question, n_hits, chunk_ids, answer, relevance, grounded in rows:
        question_words, answer_words, hits = (
            words(question),
            words(answer),
            [words_by_chunk[chunk_id] for chunk_id in chunk_ids],
        )
        assert (
            n_hits == len(set(chunk_ids)) == 5
            and answer == f"{question} {contents[chunk_ids[0]]}"
        )
        assert (
            relevance
            == sum(
                len(question_words & hit) >= max(1, len(question_words) / 2)
                for hit in hits
            )
            / 5
        )
        assert grounded == (
            5 * len(answer_words & set().union(*hits)) >= 4 * len(answer_words)
            if answer_words
            else None
        )
        hit_overlaps.append(mean(len(question_words & hit) for hit in hits))
        corpus_overlaps.append(
            mean(
                len(question_words & chunk_words)
                for chunk_words in words_by_chunk.values()
            )
        )
    assert mean(hit_overlaps) > 1.25 * mean(corpus_overlaps)


def test_evaluation_resumes_from_saved_predictions_and_counts_errors_separately(
    warehouse, table, tmp_path, stop_before
):
    question_rows = [
        (1, "1", "1"),
        (2, "2", "other"),
        (3, "3", None),
        (4, "no number", "x"),
    ]
    table("eval_questions", question_rows).write.parquet(str(tmp_path / "questions"))

    def starts_with_expected(inputs, outputs, expectations):
        return (
            outputs["response"].startswith(expectations["expected_response"])
            and inputs["question"] == "1"
        )

    def run_evaluation(completion_fn):
        def agent(records):
            return prediction.answer(records, ChatModel(completion_fn))

        scorers = [scoring.PythonScorer("starts_right", starts_with_expected)]
        return evaluation.evaluate(
            warehouse, str(tmp_path / "questions"), agent, run_id="v1", scorers=scorers
        )

    stop_before("run_metrics")
    with pytest.raises(SimulatedCrash):
        run_evaluation(lambda request: str(int(request.messages[0]["content"])))
    scored = run_evaluation(lambda request: "asked again").select(
        "answer", F.col("scores")["starts_right"]
    )
    assert collect_sorted_tuples(scored) == [
        (None, None),
        ("1", 1.0),
        ("2", 0.0),
        ("3", None),
    ]
    results = evaluation.RunResults(warehouse)
    assert (
        collect_sorted_tuples(results.metrics())
        == [("v1", "starts_right", 2, 2, 0.5, 1, 1)]
        and results.feedback().count() == 4
    )


@pytest.mark.parametrize(
    "options",
    [
        {"run_id": " "},
        {"scorers": []},
        {"scorers": [scoring.RetrievalRelevance(name="")]},
        {"predictions_table": ""},
    ],
)
def test_evaluate_fails_fast_on_empty_options(warehouse, options):
    with pytest.raises(ValueError):
        evaluation.evaluate(
            warehouse, "no such file", None, **{"run_id": "v1", **options}
        )


def test_rescoring_overwrites_only_the_rescored_run(warehouse, table):
    run_id_by_trace = {"a": "v1", "b": "v2", "c": "v2"}
    traces = [
        make_judged_trace(trace_id, response="apples", run_id=run_id)
        for trace_id, run_id in run_id_by_trace.items()
    ]
    spans = table(
        "trace_spans",
        [
            make_retriever_span(trace_id, 0, "apples", "apples", "pears")
            for trace_id in "abc"
        ],
    )
    evaluation.score_recorded_runs(warehouse, table("raw_traces", traces), spans)
    results = evaluation.score_recorded_runs(
        warehouse, table("raw_traces", traces[1:2]), spans.limit(0)
    )
    assert collect_sorted_tuples(
        results.metrics(), "run_id", "scorer", "n_scored", "n_unscored", "mean_score"
    ) == [
        ("v1", "retrieval_groundedness", 1, 0, 1.0),
        ("v1", "retrieval_relevance", 1, 0, 0.5),
        ("v1", "tool_usage", 1, 0, 1.0),
        ("v2", "retrieval_groundedness", 0, 1, None),
        ("v2", "retrieval_relevance", 0, 1, None),
        ("v2", "tool_usage", 1, 0, 1.0),
    ]
    assert (
        collect_sorted_tuples(results.feedback(), "record_id")
        == [("a",)] * 3 + [("b",)] * 3
    )


def test_large_result_list_is_not_copied_per_result(table):
    span = make_retriever_span("t", 0, "a b", "x" * 2_000_000, *["b"] * 20_000)
    assert collect_sorted_tuples(
        judging.judge_span_relevance(table("trace_spans", [span])),
        "n_results",
        "n_relevant",
    ) == [(20_001, 20_000)]


def test_model_relevance_judge(table):
    def judge(request):
        passage = request.messages[1]["content"].split()[-1]
        return {"yes": "[[relevant]]", "no": "[[not_relevant]]", "vague": "?"}[passage]

    results = [["yes", "no", None, "vague"], ["crash"], []]
    rows = [
        make_retriever_span("t", span_no, "q", *passages)
        for span_no, passages in enumerate(results)
    ]
    judged = judging.judge_span_relevance(
        table("trace_spans", rows), judging.ModelRelevanceJudge(ChatModel(judge))
    )
    assert collect_sorted_tuples(judged.drop("trace_id")) == [
        (0, 3, 1, 1 / 3, "the reply holds no label"),
        (1, 0, 0, None, "KeyError: 'crash'"),
        (2, 0, 0, None, None),
    ]
    # The model is called in a single UDF stage. The only other one is the fallback for JSON that Spark cannot parse.
    assert re.findall(r"ArrowEvalPython \[(\w+)", get_executed_plan(judged)) == [
        "run",
        "read",
    ]


def test_model_groundedness_judge(table):
    def judge(request):
        has_both_passages = (
            request.messages[1]["content"] == "Context: a\n\nb\n\nAnswer: ab"
        )
        return "[[grounded]]" if has_both_passages else "[[not_grounded]]"

    answers = {
        "both": "ab",
        "empty": "ab",
        "long": "ab",
        "silent": None,
        "no retrieval": "ab",
    }
    traces = table(
        "raw_traces",
        [
            make_judged_trace(trace_id, response=answer)
            for trace_id, answer in answers.items()
        ],
    )
    retrieved = [
        ("both", ["b"]),
        ("both", ["a", "b"]),
        ("empty", []),
        ("long", ["x" * 11]),
        ("silent", []),
    ]
    spans = table(
        "trace_spans",
        [
            make_retriever_span(trace_id, span_no, "q", *passages)
            for span_no, (trace_id, passages) in enumerate(retrieved)
        ],
    )
    judged = judging.judge_trace_groundedness(
        traces, spans, judging.ModelGroundednessJudge(ChatModel(judge), 10)
    )
    assert collect_sorted_tuples(judged) == [
        ("both", True, None),
        ("empty", False, None),
        ("long", False, None),
        ("silent", None, None),
    ]


def test_long_context_is_split_into_windows_and_judged_per_sentence(frame):
    def judge(request):
        context, claim = (
            request.messages[1]["content"]
            .removeprefix("Context: ")
            .split("\n\nAnswer: ")
        )
        assert len(context) <= 10 and "crash" not in context
        return "[[grounded]]" if claim.rstrip(".") in context else "[[not_grounded]]"

    shared_passage = "cats nap"
    contexts = {
        "all": [shared_passage, "dogs dig", "crash"],
        "half": [shared_passage, "x" * 25],
        "unsure": [shared_passage, "crash"],
    }
    answers = frame(
        "record_id string, answer string",
        [(record_id, "cats nap. dogs dig.") for record_id in contexts],
    )
    passages = frame(
        "record_id string, content string",
        [(record_id, text) for record_id in contexts for text in contexts[record_id]],
    )
    judged = judging.ModelGroundednessJudge(ChatModel(judge), 10)(answers, passages)
    verdicts = collect_sorted_tuples(
        judged.select("record_id", "grounded", F.isnotnull("error"))
    )
    assert verdicts == [
        ("all", True, False),
        ("half", False, False),
        ("unsure", None, True),
    ]


def test_context_window_limit_includes_passage_separators(frame):
    def judge(request):
        context, claim = (
            request.messages[1]["content"]
            .removeprefix("Context: ")
            .split("\n\nAnswer: ")
        )
        assert len(context) <= 10
        return "[[grounded]]" if claim in context else "[[not_grounded]]"

    answers = frame("record_id string, answer string", [("few", "e"), ("many", "e")])
    passage_rows = [("few", letter) for letter in "abcdef"] + [
        ("many", letter) for letter in "abcdefghijklmnopqrst"
    ]
    passages = frame("record_id string, content string", passage_rows)
    judged = judging.ModelGroundednessJudge(ChatModel(judge), 10)(answers, passages)
    assert collect_sorted_tuples(judged) == [("few", True, None), ("many", True, None)]


def test_scorer_error_on_one_record_does_not_fail_job(warehouse, table):
    traces = table(
        "production_traces", [("number", "q", "4", at(1)), ("word", "q", "four", at(1))]
    )
    scorers = [
        scoring.ExpectationScorer(
            "column",
            lambda actual, expected: F.try_divide(actual.try_cast("int"), expected),
        ),
        scoring.PythonScorer(
            "python", lambda inputs, outputs, expectations: int(outputs["response"]) / 8
        ),
    ]
    feedback = evaluation.score_live_answers(
        warehouse, traces, table("golden_set", [(("q",), ("8",))]), scorers
    )
    outcomes = collect_sorted_tuples(
        feedback.select("record_id", "score", F.isnotnull("error"))
    )
    assert outcomes == [("number", 0.5, False)] * 2 + [("word", None, True)] * 2


def test_tool_usage_scores_correct_repeated_failed_and_missing_calls(
    warehouse, table, tmp_path
):
    # Each synthetic question names its required tools and maps to the tool calls the agent makes.
    search_call = ("own_retriever", {"query": "ships"})
    valid_call = ("summarize", {"text": "a"})
    invalid_call = ("summarize", {})
    calls_by_question = {
        "correct: docs, summarize": [search_call, valid_call],
        "repeated: summarize": [valid_call, invalid_call],
        "failed: summarize": [invalid_call, valid_call],
        "missing: docs, translate": [valid_call],
        "unjudged": [],
    }
    table("eval_questions", enumerate(calls_by_question)).write.parquet(
        str(tmp_path / "questions")
    )

    def summarize(text: str) -> str:
        """Return the text unchanged."""
        return text

    def model(request):
        calls = [
            ToolCall(*call)
            for call in calls_by_question[request.messages[0]["content"]]
        ]
        return calls if calls and len(request.messages) == 1 else "ships sail"

    def judge(request):
        return (
            "?"
            if request.messages[0]["content"].endswith("unjudged")
            else offline.keyword_requirement(request)
        )

    retriever = KeywordRetriever.over(
        table("doc_chunks", [(7, "r", None, "ships sail")])
    )
    tools = [
        RetrieverTool(retriever, "own_retriever"),
        FunctionTool(Tool.from_function(summarize)),
    ]
    team = evaluation.ToolCallingTeam([Agent("solo", ChatModel(model), tools)])
    scorers = [scoring.RetrievalGroundedness(), scoring.ToolUsage(ChatModel(judge))]
    rows = evaluation.evaluate(
        warehouse, str(tmp_path / "questions"), team, run_id="v1", scorers=scorers
    ).collect()

    def extract_outcome(row):
        tool_usage = row.details["tool_usage"]
        counts = tool_usage and [
            tool_usage[name]
            for name in ("n_correct", "n_incorrect", "n_failed", "n_missing")
        ]
        return (
            counts,
            row.scores["tool_usage"],
            row.chunk_ids,
            row.scores["retrieval_groundedness"],
        )

    assert {row.question.partition(":")[0]: extract_outcome(row) for row in rows} == {
        "correct": ([2, 0, 0, 0], 1, [7], 1),
        "repeated": ([1, 1, 0, 0], 0, [], 0),
        "failed": ([1, 1, 1, 0], 0, [], 0),
        "missing": ([0, 1, 0, 2], 0, [], 0),
        "unjudged": (None, None, [], 0),
    }
    assert ("v1", "tool_usage", 4, 1, 0.25, 0, 1) in collect_sorted_tuples(
        evaluation.RunResults(warehouse).metrics()
    )


def test_evaluate_tool_agent(spark, folder):
    chunks = {
        row["id"]: row
        for row in read_rows(folder, "doc_chunks")
        if row["content"] is not None
    }
    rows = {row.question: row for row in evaluate_tool_agent(spark, folder).collect()}
    for question, row in rows.items():
        n_required = 1 + sum(
            word in question.lower() for word in ("calculate", "summarize", "translate")
        )
        n_missing = int("calculate" in question.lower() and row.branch != "billing")
        assert (row.n_correct, row.n_incorrect, row.n_failed, row.n_missing) == (
            n_required - n_missing,
            0,
            0,
            n_missing,
        )
        question_words, hits = words(question), [
            words(chunks[chunk_id]["content"]) for chunk_id in row.chunk_ids
        ]
        assert row.relevance == mean(
            len(question_words & hit) >= max(1, len(question_words) / 2) for hit in hits
        )
        assert row.passed == (not n_missing)

    indexed_pages = {
        (chunk["retriever"], chunk["url"]) for chunk in chunks.values() if chunk["url"]
    }
    source_retrieved = []
    for eval_row in read_rows(folder, "eval_questions"):
        hits = (
            [chunks[chunk_id] for chunk_id in rows[eval_row["request"]].chunk_ids]
            if eval_row["request"] is not None
            else []
        )
        if hits and (hits[0]["retriever"], eval_row["source_url"]) in indexed_pages:
            source_retrieved.append(
                eval_row["source_url"] in [hit["url"] for hit in hits]
            )
    assert mean(source_retrieved) >= 0.7
