import re
from collections import defaultdict
from statistics import mean

import pytest

from ragloom.operators.learned_judges import (
    ResultRelevanceTask,
    RoutingTask,
    ToolRequirementTask,
)
from ragloom.operators.tool_usage import TOOL_CATALOGUE
from ragloom.plans.training import load_model, train
from ragloom.queries.conversations import BRANCHES, learn_router
from ragloom.queries.evaluation import learn_relevance_judge
from ragloom.queries.evaluation_sql import RETRIEVALS
from ragloom.queries.tool_usage import learn_tool_requirements
from tests.builders import make_judged_trace, make_retriever_span
from tests.support import assert_matches_sql, read_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def traces(folder):
    return {row["request_id"]: row for row in read_rows(folder, "raw_traces")}


def recorded_label(trace, judge_name, label, result_no=None):
    assessments = [
        entry for entry in trace["assessments"] or () if entry["name"] == judge_name
    ]
    replies = [
        entry["reply"]
        for entry in assessments
        if result_no in (None, entry["result_no"])
    ]
    match = re.search(rf"\[\[(not_)?{label}\]\]", replies and replies[-1] or "")
    return match and not match[1]


def is_held_out(trace_id):
    return trace_id.endswith(tuple("0123"))


def balanced_accuracy(rows):
    held_out = [row for row in rows if row.held_out]
    return mean(
        mean(row.predicted == label for row in held_out if row.label is label)
        for label in (True, False)
    )


def test_learn_tool_requirements(spark, folder, traces):
    rows_by_tool = defaultdict(list)
    for row in learn_tool_requirements(spark, folder).collect():
        assert row.label == recorded_label(
            traces[row.request_id], f"{row.tool_name}_requirement_judge", "required"
        )
        assert row.held_out == is_held_out(row.request_id) and row.predicted == (
            row.probability >= 0.5
        )
        rows_by_tool[row.tool_name].append(row)
    assert {tool: len(rows) for tool, rows in rows_by_tool.items()} == dict.fromkeys(
        TOOL_CATALOGUE, len(traces)
    )
    assert mean(map(balanced_accuracy, rows_by_tool.values())) >= 0.72


def test_learn_router(spark, folder, traces):
    rows = learn_router(spark, folder).collect()
    branch_tags = {
        trace_id: dict(trace["tags"] or ()).get("branch")
        for trace_id, trace in traces.items()
    }
    assert sorted(row.request_id for row in rows) == sorted(traces)
    for row in rows:
        assert row.label == (
            branch_tags[row.request_id]
            if branch_tags[row.request_id] in BRANCHES
            else None
        )
        assert row.branch in (
            BRANCHES if traces[row.request_id]["request"] else BRANCHES[:1]
        )
    assert (
        mean(row.branch == row.label for row in rows if row.held_out and row.label)
        >= 0.72
    )


def test_learn_relevance_judge(spark, folder, traces):
    predictions_df = learn_relevance_judge(spark, folder)
    first_retrieval_sql = f"SELECT * FROM ({RETRIEVALS}) QUALIFY span_no = min(span_no) OVER (PARTITION BY trace_id)"
    results_sql = f"SELECT trace_id, generate_subscripts(results, 1) AS result_no FROM ({first_retrieval_sql})"
    expected_sql = (
        f"{results_sql} WHERE trace_id IN (SELECT request_id FROM raw_traces)"
    )
    assert_matches_sql(
        predictions_df.select("trace_id", "result_no"), expected_sql, folder
    )
    rows = predictions_df.collect()
    for row in rows:
        assert row.label == recorded_label(
            traces[row.trace_id], "relevance_judge", "relevant", row.result_no
        )
    assert balanced_accuracy(rows) >= 0.85


def test_held_out_labels_affect_metrics_but_not_saved_model(warehouse, table):
    def make_examples(held_out_branch):
        # Synthetic requests. IDs ending in 0 are held out.
        templates = [
            ("a", "my invoice", "billing"),
            ("b", "find pages", "search"),
            ("0", "find it", held_out_branch),
        ]
        rows = [
            (f"{n}{suffix}", 0, "OK", text, None, [("branch", tag)])
            for n in range(20)
            for suffix, text, tag in templates
        ]
        return task.examples(table("raw_traces", rows))

    task = RoutingTask(BRANCHES)
    correct_run, mislabelled_run = (
        train(warehouse, "router", task, make_examples(branch))
        for branch in ("search", "account")
    )
    assert (
        collect_sorted_tuples(correct_run.quality),
        collect_sorted_tuples(mislabelled_run.quality),
    ) == ([(20, 1.0, 1.0)], [(20, 0.0, 0.0)])
    reloaded_predictions_df = task.predict(
        load_model(warehouse, "router"), make_examples("search")
    )
    assert collect_sorted_tuples(reloaded_predictions_df) == collect_sorted_tuples(
        correct_run.predictions
    )


def test_training_handles_unlabelled_data(warehouse, table):
    unlabelled_df = table("raw_traces", [("a", 0, "OK", "find pages")])
    routing_task = RoutingTask(BRANCHES)
    relevance_task = ResultRelevanceTask()
    assert (
        train(warehouse, "router", routing_task, routing_task.examples(unlabelled_df))
        .predictions.first()
        .predicted
        == "billing"
    )
    examples_df = relevance_task.examples(
        unlabelled_df, table("trace_spans", [make_retriever_span("a", 0, None, None)])
    )
    assert (
        train(warehouse, "judge", relevance_task, examples_df)
        .predictions.first()
        .probability
        == 0.5
    )


def test_training_handles_single_class_labels(warehouse, table):
    task = ToolRequirementTask(["summarize", "translate"])
    examples_df = task.examples(
        table(
            "raw_traces",
            [make_judged_trace(trace_id, ["summarize"]) for trace_id in "abc"],
        )
    )
    assert all(
        0 < row.probability < 1
        for row in train(warehouse, "tools", task, examples_df).predictions.collect()
    )
