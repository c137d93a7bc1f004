"""Small test cases with hand-computed expected results. All traces and chat turns are synthetic."""

import json

from ragloom.operators import (
    browsing,
    chunk_sizes,
    golden,
    indexing,
    messages,
    recorded_runs,
    retrieval_reports,
    routing,
    scoring,
    tool_usage,
    traces,
)
from ragloom.operators.vector_search import NamedRetriever, query_retrievers
from ragloom.queries.evaluation import EXAMPLE_SCORERS
from tests.builders import make_event, make_judged_trace, make_retriever_span
from tests.support import assert_same_rows, at, collect_sorted_tuples

EAST = [1.0, 0]
NORTH_EAST = [1.0, 1]
NORTH = [0.0, 1]
INDEX_ROWS = [
    (1, "a", "u1", "one", EAST),
    (2, "a", "u2", "two", NORTH_EAST),
    (3, "a", "u3", "three", NORTH),
]


def test_each_retriever_uses_its_own_top_k_and_columns(table):
    index_df = table(
        "chunk_index",
        [
            *INDEX_ROWS,
            (4, "b", "u4", "four", NORTH),
            (5, "b", "u5", "five", NORTH_EAST),
        ],
    )
    retrievers = [
        NamedRetriever("a", 2, ("content",)),
        NamedRetriever("b", 1, ("url",)),
    ]
    hits_df = query_retrievers(
        table("eval_questions", [(9, "q", None, "a", None, EAST)]),
        index_df,
        retrievers,
        dimensions=2,
    )
    assert collect_sorted_tuples(hits_df) == [
        (9, "a", 1, 1, None, "one"),
        (9, "a", 2, 2, None, "two"),
        (9, "b", 1, 5, "u5", None),
    ]


def test_hit_rate_and_reciprocal_rank(table):
    source_urls = ["u1", "u2", "u3", None]
    questions_df = table(
        "eval_questions",
        [(i, "q", None, "a", url, EAST) for i, url in enumerate(source_urls)],
    )
    rates_df = retrieval_reports.compute_hit_rates(
        questions_df, table("chunk_index", INDEX_ROWS), dimensions=2, k=2
    )
    assert_same_rows(rates_df, [("a", 3, 2, 2 / 3, (1 + 1 / 2) / 3)])


def test_page_usage_deduplicates_spans(table):
    def make_span(trace_id, *urls):
        return (
            trace_id,
            0,
            None,
            "s",
            "RETRIEVER",
            at(1),
            None,
            json.dumps({"results": [{"url": url} for url in urls]}),
        )

    spans_df = table(
        "trace_spans",
        [make_span("t", "gone", "used", "used")] * 2
        + [make_span("s", None, None, "used")],
    )
    chunks_df = table(
        "doc_chunks", [(1, "r", "used"), (2, "r", "idle"), (3, "r", "idle")]
    )
    usage = collect_sorted_tuples(
        retrieval_reports.summarize_page_usage(spans_df, chunks_df)
    )
    assert usage == [
        ("gone", 0, 1, 1, 1),
        ("idle", 2, 0, 0, None),
        ("used", 1, 3, 2, 2),
    ]


def test_runs_are_compared_by_record_id(table):
    passages = {
        ("v1", "up"): "x",
        ("v1", "down"): "q",
        ("v1", "same"): "q",
        ("v1", "alone"): "x",
    }
    passages |= {("v2", "up"): "q", ("v2", "down"): "x", ("v2", "same"): "q"}
    traces_df = table(
        "raw_traces",
        [
            make_judged_trace(run + record, run_id=run, record_id=record)
            for run, record in passages
        ],
    )
    spans_df = table(
        "trace_spans",
        [
            make_retriever_span("".join(key), 0, "q", passage)
            for key, passage in passages.items()
        ],
    )
    assert_same_rows(
        recorded_runs.compare_runs(traces_df, spans_df),
        [("v2", "v1", 3, 1, 1, 1, 2 / 3, 2 / 3)],
    )


def test_uncovered_questions_are_ranked_by_distinct_trace_count(table):
    rows = [
        ("a", "rare", 1),
        ("a", "rare", 5),
        ("b", "often", 2),
        ("c", "often", 3),
        ("d", "known", 4),
    ]
    traces_df = table(
        "production_traces",
        [(trace_id, question, "r", at(day)) for trace_id, question, day in rows],
    )
    queue_df = table(
        "review_queue",
        [("b", "kim", "x", at(1), status) for status in ("pending", "merged")],
    )
    ranked_df = golden.get_top_uncovered_questions(
        traces_df, table("golden_set", [(("known",), None)]), queue_df, limit=5
    )
    assert collect_sorted_tuples(ranked_df) == [
        ("often", 1, 2, at(3), 1),
        ("rare", 2, 1, at(5), 0),
    ]


def test_preview_returns_latest_traces_with_truncated_text(table):
    rows = [
        ("old", "q", "r", at(1)),
        ("b", "q", "r", at(2)),
        ("a", "😀" * 81, "r" * 121, at(2)),
    ]
    preview = collect_sorted_tuples(
        browsing.preview(table("production_traces", rows), limit=2)
    )
    assert preview == [
        (1, "a", "😀" * 80, "r" * 120, at(2), 3),
        (2, "b", "q", "r", at(2), 3),
    ]


def test_tagged_traces_are_ranked_latest_first(table):
    rows = [
        ("old", 1, "x"),
        ("b", 2, "x"),
        ("a", 2, "x"),
        ("a", 2, "x"),
        ("other case", 3, "X"),
    ]
    traces_df = table(
        "raw_traces",
        [
            (trace_id, ts, "OK", None, None, [("run", tag_value)])
            for trace_id, ts, tag_value in rows
        ],
    )
    assert collect_sorted_tuples(
        traces.get_latest_tagged_traces(traces_df, "run", "x"), "position", "request_id"
    ) == [(1, "a"), (2, "b"), (3, "old")]


def test_payload_audit_counts_traces_by_shape(table):
    question_request, blank_request = (
        json.dumps([{"role": "user", "content": content}]) for content in ("q", " ")
    )
    rows = [("a", 0, "OK", question_request, "r")] * 2 + [
        ("b", 0, "OK", blank_request, "r"),
        ("c", 0, "ERROR", "{}", None),
    ]
    audit = collect_sorted_tuples(traces.audit_payloads(table("raw_traces", rows)))
    assert audit == [
        ("ERROR", "unknown", "none", 1, 0, 1, 0),
        ("OK", "list", "text", 2, 1, 0, 1),
    ]


def test_response_contains_new_messages_in_order(table):
    input_event = (
        *make_event("r", 0, "q", "hi", kind=messages.INPUT_EVENT)[:-1],
        '{"user":1}',
    )
    output_events = [
        make_event("r", *args)
        for args in [
            (1, "q", "hi"),
            (3, "b", "two"),
            (2, "a", "one"),
            (4, "a", "again"),
        ]
    ]
    unanswered_event = make_event("mute", 0, "q", "hi", kind=messages.INPUT_EVENT)
    responses = collect_sorted_tuples(
        messages.responses(
            table("agent_events", [input_event, *output_events, unanswered_event])
        )
    )
    expected_items = (("a", "assistant", "one"), ("b", "assistant", "two"))
    assert responses == [("mute", 0, (), None), ("r", 2, expected_items, '{"user":1}')]


def test_router_uses_last_input_and_first_matching_branch(table):
    inputs = [
        ("last", 0, "billing"),
        ("last", 1, "RESEARCH"),
        ("both", 0, "search billing"),
        ("none", 0, "hello"),
    ]
    events_df = table(
        "agent_events",
        [
            make_event(*key, None, text, kind=messages.INPUT_EVENT)
            for *key, text in inputs
        ],
    )
    routes = collect_sorted_tuples(
        routing.route_by_keyword(events_df, ["billing", "search"])
    )
    assert routes == [
        ("both", "billing", True),
        ("last", "search", True),
        ("none", "billing", False),
    ]


def test_sample_takes_first_questions_in_lexicographic_order(table):
    questions_df = table(
        "eval_questions",
        [(1, "b", "x"), (2, None, "x"), (4, "a", "x"), (3, "a", None), (5, "B", "x")],
    )
    sample = collect_sorted_tuples(
        golden.take_first_records(questions_df, limit=2),
        "question_id",
        "inputs",
        "expectations",
    )
    assert sample == [(3, ("a",), (None,)), (5, ("B",), ("x",))]


def test_chunk_size_audit_handles_boundary_values(table):
    contents = [None, "w " * 20, "w " * 21, "w " * 500, "w " * 501]
    chunks_df = table(
        "doc_chunks",
        [(chunk_id, "r", "u", content) for chunk_id, content in enumerate(contents)],
    )
    assert_same_rows(
        chunk_sizes.audit_chunk_sizes(chunks_df), [("r", 5, 1, 1, 2, 1, 1042, 501, 1)]
    )


def test_verdict_uses_first_label_of_last_judge_reply(table):
    replies = [
        ("a", "[[required]]"),
        ("a", "[[not_required]] or [[required]]"),
        ("b", "[[required]]"),
        ("b", "unsure"),
    ]
    assessments = [
        (f"{tool}_requirement_judge", None, None, text) for tool, text in replies
    ]
    traces_df = table("raw_traces", [{"assessments": assessments}])
    verdicts = collect_sorted_tuples(
        tool_usage.get_recorded_verdicts(traces_df, ["a", "b", "c"]),
        "tool_name",
        "n_replies",
        "verdict",
    )
    assert verdicts == [
        ("a", 2, "not_required"),
        ("b", 2, "error"),
        ("c", 0, "unjudged"),
    ]


def test_example_scorers_score_latest_answer(table):
    rows = [
        ("t", "q", "stale", at(1)),
        ("t", "q", "Use the red button", at(2)),
        ("u", "not golden", "r", at(1)),
    ]
    records_df = scoring.build_live_records(
        table("production_traces", rows),
        table("golden_set", [(("q",), ("red button",))]),
    )
    feedback_df = scoring.score_records(records_df, EXAMPLE_SCORERS).select(
        "record_id", "scorer", "score"
    )
    assert_same_rows(
        feedback_df,
        [("t", "contains_expected", 1.0), ("t", "word_f1", 2 * 2 / (4 + 2))],
    )


def test_freshness_counts_reassigned_chunk_under_new_retriever(table):
    chunks_df = table(
        "doc_chunks",
        [(1, "a"), (2, "b", "u", "new"), (3, "b", "u", "same"), (4, "b", "u", "x")],
    )
    index_df = table(
        "chunk_index",
        [(1, "a"), (2, "b", "u", "old"), (3, "a", "u", "same"), (5, "c", "u", "x")],
    )
    report = collect_sorted_tuples(indexing.summarize_freshness(chunks_df, index_df))
    assert report == [
        ("a", 1, 0, 0, 0, True),
        ("b", 0, 1, 2, 0, False),
        ("c", 0, 0, 0, 1, False),
    ]
