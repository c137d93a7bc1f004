"""Tests for thread histories, using a synthetic event log small enough to verify by hand."""

import re

import pytest

from ragloom.operators import messages, numbering
from ragloom.sources.scratch import materialize
from tests.support import at, get_executed_plan, settings, collect_sorted_tuples

COLUMNS = (
    "request_id",
    "seq",
    "conversation_id",
    "event_ts",
    "event_type",
    "message_id",
    "role",
    "content",
)
EVENT_LOG = [
    ("b", 1, "chat", at(1), messages.INPUT_EVENT, "m1", "user", "hello"),
    ("b", 2, "chat", at(3), messages.OUTPUT_DONE_EVENT, "m2", "assistant", "draft"),
    ("b", 2, "chat", at(3), messages.OUTPUT_DONE_EVENT, "m2", "assistant", "draft"),
    ("a", 1, "chat", at(2), messages.INPUT_EVENT, None, "user", "again"),
    ("a", 2, "chat", at(2), messages.INPUT_EVENT, None, "user", "again"),
    ("a", 3, "chat", at(2), messages.OUTPUT_DONE_EVENT, "m2", "tool", None),
    ("a", 3, "chat", at(2), messages.OUTPUT_DONE_EVENT, "m2", "tool", None),
    ("c", 1, None, at(1), messages.INPUT_EVENT, "m1", "user", "alone"),
]


@pytest.fixture
def threaded(table):
    return messages.thread_events(
        materialize(
            table("agent_events", [dict(zip(COLUMNS, row)) for row in EVENT_LOG])
        )
    )


def test_message_keeps_first_position_and_latest_content(threaded):
    assert collect_sorted_tuples(messages.build_thread_histories(threaded)) == [
        ("c", 0, "m1", "user", "alone", 1),
        ("chat", 0, "m1", "user", "hello", 1),
        ("chat", 1, "m2", "tool", None, 2),
        ("chat", 2, None, "user", "again", 1),
        ("chat", 3, None, "user", "again", 1),
    ]


def test_content_is_excluded_from_numbering_and_shuffled_once(
    spark, threaded, monkeypatch
):
    numbering_plans = []
    original_freeze = numbering._freeze_ranges
    monkeypatch.setattr(
        numbering,
        "_freeze_ranges",
        lambda df: numbering_plans.append(get_executed_plan(df)) or original_freeze(df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        join_plan = get_executed_plan(messages.build_thread_histories(threaded))
    assert "content#" not in numbering_plans[0]
    # Expect one shuffle for the numbered keys and one shared by content deduplication and the join.
    assert len(re.findall(r"\bExchange hashpartitioning\(request_id", join_plan)) == 2
