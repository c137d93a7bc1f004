import pytest

from ragloom.operators import browsing
from ragloom.operators.browsing import PageRequest
from ragloom.sources.inputs import TraceColumns
from tests.support import at, collect_sorted_tuples


@pytest.mark.parametrize(
    "top_k_rows", [0, 3, 1000], ids=["tied times", "slices of time", "top-k"]
)
def test_page_number_is_clamped_to_valid_range(frame, table, monkeypatch, top_k_rows):
    monkeypatch.setattr(browsing, "TOP_K_ROWS", top_k_rows)
    rows = [
        (trace_id, "it's", "", at(day))
        for trace_id, day in zip("abcde", (1, 2, 2, 2, 3))
    ]
    traces = frame(
        "id string, `the.question` string, answer string, `at time` timestamp", rows * 2
    )
    queue = table(
        "review_queue",
        [
            ("a", "kim", "x", at(1), status)
            for status in ("pending", "pending", "merged")
        ],
    )
    requests = [
        PageRequest("IT'S", -1),
        PageRequest(page=1),
        PageRequest(page=99),
        PageRequest("' OR ''='"),
    ]
    pages = browsing.browse(
        traces, queue, requests, page_size=2, columns=TraceColumns(*traces.columns)
    )
    expected = [
        (1, 1, 0, "e", 0),
        (1, 2, 0, "b", 0),
        (2, 1, 1, "c", 0),
        (2, 2, 1, "d", 0),
        (3, 1, 2, "a", 2),
    ]
    assert (
        collect_sorted_tuples(
            pages, "request_no", "position", "page", "trace_id", "reviews"
        )
        == expected
    )


def test_page_count_is_at_least_one(table):
    traces = table(
        "production_traces", [("t", "ab", "", at(1))] * 25 + [("t", "", "b", at(1))]
    )
    assert collect_sorted_tuples(browsing.count_matches(traces, ["a", "b", "c"])) == [
        ("a", 25, 1),
        ("b", 26, 2),
        ("c", 0, 1),
    ]
