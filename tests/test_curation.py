import shutil

import pytest

from ragloom.operators import golden, reviews
from ragloom.plans import curation
from ragloom.plans.curation import LoadReport, MergeReport
from ragloom.sources.inputs import TraceColumns
from ragloom.sources.tables import Warehouse
from tests.support import SimulatedCrash, at, collect_sorted_tuples

# All questions, answers and names in this module are synthetic test data.
TRACES = [
    (trace, question, "r", at(1))
    for trace, question in zip("abcde", ["A?", "B?", "Known?", "Twin?", "Twin?"])
]
REVIEW_QUEUE = [
    ("a", "kim", "lone", at(1), "pending"),
    ("a", "lee", "closed", at(2), "merged"),
    ("b", "kim", "earlier", at(1), "pending"),
    ("b", "kim", "later", at(2), "pending"),
    *[
        (trace, "kim", f"for {trace}", at(day), "pending")
        for day, trace in enumerate(["c", "d", "e", "lost"], 1)
    ]
    * 2,
]
EXISTING_GOLDEN_ROW = ("Known?", "old answer")
MERGED_GOLDEN_SET = [
    ("B?", "later"),
    EXISTING_GOLDEN_ROW,
    ("Twin?", "for d"),
    ("Twin?", "for e"),
]


def make_raw_trace(request_id, request="q", source="chat", answers=()):
    assessments = [
        {"name": "expected_response", "source_id": name, "reply": reply}
        for name, reply in answers
    ]
    return request_id, 0, "OK", request, "r", [("source", source)], assessments


def read_golden_set(warehouse):
    return collect_sorted_tuples(
        golden.flatten_golden_records(warehouse.table("golden_set").read())
    )


def pending(warehouse):
    return collect_sorted_tuples(
        warehouse.table("review_queue").read().filter("status = 'pending'"),
        "expected_response",
    )


@pytest.fixture
def reviewed(warehouse, table):
    warehouse.table("production_traces").replace(table("production_traces", TRACES * 2))
    warehouse.table("review_queue").replace(table("review_queue", REVIEW_QUEUE))
    warehouse.table("golden_set").replace(
        table("golden_set", [tuple(zip(EXISTING_GOLDEN_ROW))])
    )
    return warehouse


def test_load_traces_reports_row_counts_and_deduplicates(warehouse, table):
    raw_df = table(
        "raw_traces",
        [
            make_raw_trace("a"),
            make_raw_trace("a"),
            make_raw_trace("b", ""),
            make_raw_trace("c", source="Chat"),
        ],
    )
    assert curation.load_traces(
        warehouse, raw_df, tag="source", value="chat"
    ) == LoadReport(2, 1, 1, 1)
    assert curation.load_traces(
        warehouse, raw_df, tag="source", value="chat"
    ) == LoadReport(2, 1, 0, 1)


def test_load_traces_rejects_schema_mismatch(warehouse, table):
    warehouse.table("production_traces").create("trace_id string, question string")
    with pytest.raises(ValueError, match="columns"):
        curation.load_traces(
            warehouse,
            table("raw_traces", [make_raw_trace("a")]),
            tag="source",
            value="chat",
        )


def test_submit_reviews_is_idempotent_on_retry(warehouse, table, stop_before):
    answers = [
        ("kim", ' it\'s  "so"\xa0'),
        (None, "twice"),
        (None, "twice"),
        ("lee", " "),
        ("lee", None),
    ]
    submissions_df = reviews.extract_expected_responses(
        table("raw_traces", [make_raw_trace("a", answers=answers)] * 2)
    )
    stop_before("refused_reviews")
    with pytest.raises(SimulatedCrash):
        curation.submit_reviews(
            warehouse, submissions_df, run_id="monday", submitted_at=at(3)
        )
    curation.submit_reviews(warehouse, submissions_df, run_id="monday")
    accepted = [("kim", 'it\'s  "so"'), ("unknown", "twice"), ("unknown", "twice")]
    assert collect_sorted_tuples(warehouse.table("review_queue").read()) == [
        ("a", *row, at(3), "pending") for row in accepted
    ]
    assert collect_sorted_tuples(
        warehouse.table("refused_reviews").read(), "reason"
    ) == [("blank_answer",), ("no_answer",)]


def test_merge_reviews_closes_approved_reviews_and_rerun_is_noop(reviewed):
    report = curation.merge_reviews(reviewed, min_approvals=2)
    assert report == MergeReport(
        candidates=5, inserted=3, queue={"merged": (11, 6), "pending": (1, 1)}
    )
    assert read_golden_set(reviewed) == MERGED_GOLDEN_SET and pending(reviewed) == [
        ("lone",)
    ]

    tables = [
        reviewed.table(name)
        for name in ("golden_set", "review_queue", "merge_decisions")
    ]
    versions = [table.version() for table in tables]
    assert curation.merge_reviews(reviewed, min_approvals=2) == MergeReport(
        0, 0, report.queue
    )
    assert [table.version() for table in tables] == versions


def test_merge_reviews_supports_question_deduplication_and_custom_columns(reviewed):
    renamed_df = (
        reviewed.table("production_traces").read().toDF("id", "asked", "said", "at")
    )
    reviewed.table("chats").replace(renamed_df)
    tables = curation.CurationTables(traces="chats")
    columns = TraceColumns(*renamed_df.columns)
    curation.merge_reviews(
        reviewed, min_approvals=2, one_per_question=True, tables=tables, columns=columns
    )
    assert read_golden_set(reviewed) == [
        ("B?", "later"),
        EXISTING_GOLDEN_ROW,
        ("Twin?", "for e"),
    ]


@pytest.mark.parametrize("unwritten", ["golden_set", "review_queue"])
def test_merge_reviews_resumes_after_crash_and_leaves_late_review_pending(
    reviewed, table, stop_before, unwritten
):
    stop_before(unwritten)
    with pytest.raises(SimulatedCrash):
        curation.merge_reviews(reviewed, min_approvals=2)
    reviewed.table("review_queue").append(
        table("review_queue", [("b", "lee", "meanwhile", at(9), "pending")])
    )
    assert curation.merge_reviews(reviewed, min_approvals=2).inserted == 3
    assert read_golden_set(reviewed) == MERGED_GOLDEN_SET and pending(reviewed) == [
        ("lone",),
        ("meanwhile",),
    ]


def test_relocated_warehouse_does_not_reapply_last_merge(spark, reviewed, tmp_path):
    curation.merge_reviews(reviewed, min_approvals=2)
    relocated = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "elsewhere"))
    )
    assert (
        curation.merge_reviews(relocated, min_approvals=2).candidates == 0
        and read_golden_set(relocated) == MERGED_GOLDEN_SET
    )
    assert all(
        "elsewhere" in path
        for path in relocated.table("golden_set").read().inputFiles()
    )


def test_close_reviews_recovers_from_crash_and_is_idempotent(reviewed, stop_before):
    stop_before("review_queue")
    with pytest.raises(SimulatedCrash):
        curation.close_reviews(reviewed, min_approvals=2)
    assert collect_sorted_tuples(reviewed.table("review_queue").read()) == sorted(
        REVIEW_QUEUE
    )
    first_run, second_run = (
        collect_sorted_tuples(curation.close_reviews(reviewed, min_approvals=2))
        for _ in range(2)
    )
    assert (
        first_run == second_run
        and len(first_run) == len(REVIEW_QUEUE)
        and pending(reviewed) == [("lone",)]
    )


def test_rejects_min_approvals_below_one(warehouse, table):
    with pytest.raises(ValueError, match="min_approvals"):
        curation.merge_reviews(warehouse, min_approvals=0)
    with pytest.raises(ValueError, match="min_approvals"):
        reviews.compute_consensus(table("review_queue", []), 0)


def test_upsert_golden_set_is_idempotent(warehouse, table, tmp_path):
    source_rows = [
        (1, "a", "first"),
        (2, "a", "answer"),
        (3, "a", None),
        (4, "b", None),
        (5, None, "no question"),
    ]
    table("eval_questions", source_rows).write.parquet(str(tmp_path / "questions"))
    for expected_origins in (["inserted", "inserted"], ["updated", "kept"]):
        report = curation.upsert_golden_set(warehouse, str(tmp_path / "questions"))
        assert (
            report.total,
            [origin for _, origin in collect_sorted_tuples(report.origins)],
        ) == (2, expected_origins)
        assert read_golden_set(warehouse) == [("a", "answer"), ("b", None)]
    assert collect_sorted_tuples(warehouse.table("golden_set_aside").read()) == [
        ("supplied", "no question")
    ]


def test_run_curation_resumes_after_crash_and_reports_all_candidates(
    warehouse, table, stop_before
):
    raw_df = table(
        "raw_traces",
        [
            make_raw_trace("a", answers=[("kim", "yes")]),
            make_raw_trace("b", "", answers=[("kim", "no")]),
        ],
    )

    def run(run_id):
        return collect_sorted_tuples(
            curation.run_curation(
                warehouse, raw_df, run_id=run_id, tag="source", value="chat"
            )
        )

    stop_before("review_queue", skip=1)
    with pytest.raises(SimulatedCrash):
        run("monday")
    traces_version = warehouse.table("production_traces").version()
    assert (
        run("monday")
        == run("monday")
        == [("a", 1, "yes", "inserted", 1), ("b", 1, "no", "no_trace", 0)]
    )
    assert (
        read_golden_set(warehouse) == [("q", "yes")]
        and warehouse.table("production_traces").version() == traces_version
    )


def test_replay_merges_accumulates_reviews_until_threshold(table):
    days = (1, 2, 4, 4, 5, 6, 9, 20)
    queue_df = table(
        "review_queue",
        [("a", "kim", f"day {day}", at(day, 12), "merged") for day in days],
    )
    merges = [
        (day.day, count, answer)
        for _, day, count, answer in collect_sorted_tuples(
            reviews.replay_merges(queue_df, 3)
        )
    ]
    assert merges == [(5, 4, "day 4"), (10, 3, "day 9")]


def test_daily_approx_distinct_counts_are_within_tolerance(spark, folder):
    queue_df = spark.read.parquet(f"{folder}/review_queue.parquet")
    rows = [
        (status, submitted_at.date(), trace_id)
        for status, submitted_at, trace_id in collect_sorted_tuples(
            queue_df, "status", "submitted_at", "trace_id"
        )
    ]
    summary = collect_sorted_tuples(reviews.summarize_queue_by_day(queue_df))
    assert [row[:2] for row in summary] == sorted({row[:2] for row in rows})
    for status, day, total, daily_distinct, cumulative_distinct in summary:
        daily_trace_ids = [row[2] for row in rows if row[:2] == (status, day)]
        cumulative_trace_ids = {
            row[2] for row in rows if row[0] == status and row[1] <= day
        }
        assert total == len(daily_trace_ids)
        assert (daily_distinct, cumulative_distinct) == pytest.approx(
            (len(set(daily_trace_ids)), len(cumulative_trace_ids)), rel=0.03
        )
