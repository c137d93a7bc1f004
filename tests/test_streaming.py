"""Streaming tests. Each stream is restarted between batches, and later batches contain late and duplicate rows."""

from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ragloom.operators.messages import (
    INPUT_EVENT,
    MESSAGE_KEY,
    get_message_occurrences,
    first_sightings,
    drop_echoed_inputs,
)
from ragloom.sources.schemas import SCHEMAS
from ragloom.sources.tables import Table
from ragloom.streaming.conversations import StreamingMessages, StreamingThreads
from ragloom.streaming.corpus import (
    StreamingChunks,
    StreamingChunkTable,
    StreamingHits,
    StreamingIndex,
)
from ragloom.streaming.curation import StreamingConsensus, StreamingTraces
from ragloom.streaming.feeds import read_file_stream, replay
from ragloom.streaming.monitoring import StreamingToolFailures, StreamingToolUsage
from ragloom.streaming.sinks import KeyedTable, ReducedTable, StreamOptions
from tests.builders import (
    make_event,
    make_judged_trace,
    make_strict_embedder,
    make_tool_span,
)
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    at,
    read_rows,
    count_scanned_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows as a new file in a table's source directory and return a file stream over that directory."""

    def write_batch(table_name, rows):
        (tmp_path / table_name).mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(SCHEMAS[table_name], rows),
                tmp_path / table_name / f"{uuid4().hex}.parquet",
            )
        return read_file_stream(spark, str(tmp_path / table_name), table_name)

    return write_batch


@pytest.fixture
def crashing(monkeypatch):
    """Crash a stream after its first write but before the checkpoint commit, then restart it."""

    def crash_and_restart(start_query):
        original_append = Table.append

        def append_then_crash(*args):
            original_append(*args)
            raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "append", append_then_crash)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return crash_and_restart


def test_replay_emits_all_rows_across_micro_batches(spark, folder, options):
    batch_sizes = []
    stream = replay(spark, folder, "review_queue", batches=4)
    writer = stream.writeStream.option(
        "checkpointLocation", options.checkpoint
    ).trigger(availableNow=True)
    writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).start().awaitTermination()
    assert len(batch_sizes) == 4 and sum(batch_sizes) == len(
        read_rows(folder, "review_queue")
    )


def test_compaction_keeps_latest_row_per_key(warehouse, frame):
    keyed_table = KeyedTable(
        warehouse.table("keyed"), ["key"], sticky=["sticky"], fan_in=2
    )
    batches = [
        [(0, "a", "x"), (0, "b", "y"), (0, None, None)],
        [(1, "a", None)],
        [(None, "b", None)],
        [(3, None, "z")],
    ]
    folder_counts = []
    for rows in batches:
        keyed_table.upsert(frame("value int, key string, sticky string", rows))
        folder_counts.append(len(keyed_table.table.version().folders))
    assert collect_sorted_tuples(keyed_table.read()) == [
        (None, "b", "y"),
        (1, "a", "x"),
        (3, None, "z"),
    ] and folder_counts == [1, 1, 2, 1]


def test_consensus(warehouse, deliver, options, crashing):
    job = StreamingConsensus(warehouse)
    job.start(deliver("review_queue", []), options, 2).awaitTermination()
    assert collect_sorted_tuples(job.read()) == []
    queue = deliver(
        "review_queue", [(trace, "kim", "newest", at(20), "pending") for trace in "aab"]
    )
    crashing(lambda: job.start(queue, options, 2))
    job.start(
        deliver("review_queue", [("a", "lee", "late", at(1), "pending")]), options, 2
    ).awaitTermination()
    assert collect_sorted_tuples(job.read()) == [("a", "newest", "kim", at(20), 3)]


def test_traces(warehouse, deliver, options, crashing):
    job = StreamingTraces(warehouse)
    first_batch = [("a", 10**12, "OK", "q", "r"), ("b", 10**12, "OK", None, "r")]
    raw_traces = deliver("raw_traces", first_batch)
    crashing(lambda: job.start(raw_traces, options))
    job.start(
        deliver("raw_traces", [*first_batch, ("late", 0, "OK", "q", "r")]), options
    ).awaitTermination()
    assert collect_sorted_tuples(job.read(), "trace_id") == [
        ("a",),
        ("late",),
    ] and collect_sorted_tuples(job.dropped()) == [("b", "no_question")]


def test_chunks(warehouse, deliver, options):
    job = StreamingChunks(warehouse)
    long_text = "m " * 600
    short_text = "z " * 21
    job.start(
        deliver(
            "raw_docs", [(url, long_text) for url in ("kept", "shrunk", "emptied")]
        ),
        options,
    ).awaitTermination()
    second_batch = [
        ("kept", "a " * 30),
        ("kept", None),
        ("shrunk", short_text),
        ("emptied", "z"),
    ]
    job.start(deliver("raw_docs", second_batch), options).awaitTermination()
    assert collect_sorted_tuples(job.read(), "url", "chunk_no") == [
        ("kept", 0),
        ("kept", 1),
        ("shrunk", 0),
    ]
    assert collect_sorted_tuples(job.failures()) == []


def test_duplicate_or_lower_ranked_text_is_not_rechunked(warehouse, deliver, options):
    job = StreamingChunks(warehouse)
    first_batch = [("repeated", "m " * 30), ("outbid", "m " * 30)]
    job.start(deliver("raw_docs", first_batch), options).awaitTermination()
    job.start(
        deliver("raw_docs", [first_batch[0], ("outbid", "a " * 30)]), options
    ).awaitTermination()
    assert collect_sorted_tuples(
        warehouse.table("live_chunks").read(), "url", "text"
    ) == sorted(first_batch)


def test_key_lookup_skips_most_stored_rows(spark, warehouse):
    keyed_table = KeyedTable(warehouse.table("keyed"), ["id"])
    keyed_table.upsert(
        spark.range(0, 400_000, 1, 1).selectExpr(
            "id * 7919 % 400000 AS id", "id AS value"
        )
    )
    matched_df = keyed_table.read(keys_of=spark.range(5, 400_000, 300_000))
    assert count_scanned_rows(matched_df) < 50_000 and collect_sorted_tuples(
        matched_df, "id"
    ) == [(5,), (300_005,)]


def test_compacted_chunk_table_ignores_stale_changes(
    warehouse, table, deliver, options, crashing
):
    def deliver_changes(*rows):
        return deliver(
            "chunk_changes",
            [
                (key, "r", None, change_type, change_type, version, at(1))
                for key, change_type, version in rows
            ],
        )

    job = StreamingChunkTable(warehouse, fan_in=2)
    job.build(table("doc_chunks", [(key, "r", None, "first") for key in (1, 2, 3)]))
    job.start(
        deliver_changes((1, "delete", 5), (2, "update_postimage", 5)), options
    ).awaitTermination()
    assert job.reading_cost() == (1, 0)
    late_changes = deliver_changes((1, "insert", 4), (2, "insert", 5), (4, "insert", 1))
    crashing(lambda: job.start(late_changes, options))
    expected = [(2, "update_postimage", 5), (3, "first", None), (4, "insert", 1)]
    assert (
        collect_sorted_tuples(job.read(), "id", "content", "commit_version") == expected
    )


def test_index(warehouse, table, deliver, options, crashing):
    def deliver_changes(*rows):
        change_rows = [
            (key, "moved", None, text, change_type, version, at(1))
            for key, text, change_type, version in rows
        ]
        return deliver("chunk_changes", change_rows)

    chunks = table(
        "doc_chunks",
        [(1, "r", None, "same"), (2, "r", None, "old"), (3, "r", None, "gone")],
    )
    StreamingIndex(warehouse, make_strict_embedder("same", "old", "gone")).build(chunks)
    job = StreamingIndex(warehouse, make_strict_embedder("edited", "added"))
    job.build(chunks)
    change_feed = deliver_changes(
        (1, "same", "update_postimage", 5),
        (2, "edited", "update_postimage", 5),
        (3, "other", "delete", 5),
    )
    crashing(lambda: job.start(change_feed, options))
    late_changes = deliver_changes(
        (2, "stale", "insert", 5),
        (3, "revived", "insert", 4),
        (4, "added", "insert", 1),
    )
    job.start(late_changes, options).awaitTermination()
    assert collect_sorted_tuples(
        job.read().dropna(subset=["embedding"]), "id", "retriever", "content"
    ) == [
        (1, "moved", "same"),
        (2, "moved", "edited"),
        (4, "moved", "added"),
    ]


def test_hits(warehouse, table, deliver, options, crashing):
    job = StreamingHits(warehouse)
    index = table(
        "chunk_index", [(1, "r", None, "x", [1.0, 0]), (2, "r", None, "y", [0.0, 1])]
    )

    def start_query(questions):
        return job.start(
            questions, index, options, dimensions=2, k=1, columns=["content"]
        )

    question_stream = deliver("eval_questions", [(1, "q", None, "r", None, [0.0, 3])])
    crashing(lambda: start_query(question_stream))
    start_query(
        deliver("eval_questions", [(2, "q", None, "r", None, [2.0, 0])])
    ).awaitTermination()
    assert collect_sorted_tuples(job.read()) == [
        (1, 1, 2, "y", 1.0),
        (2, 1, 1, "x", 1.0),
    ]


def test_tool_usage(warehouse, deliver, options):
    job = StreamingToolUsage(warehouse)

    def run_batch(traces, spans):
        job.start(
            deliver("raw_traces", traces), deliver("trace_spans", spans), options
        ).awaitTermination()
        return collect_sorted_tuples(job.read(), "trace_id", "mistakes")

    early_spans = [
        make_tool_span("a", 5, "summarize"),
        make_tool_span("b", 0, "translate"),
        make_tool_span("never", 0, "translate"),
    ]
    assert run_batch(
        [make_judged_trace("a", ["summarize"]), make_judged_trace("idle")], early_spans
    ) == [("a", 0), ("idle", 0)]
    late_first_call = make_tool_span("a", 1, "summarize", "error")
    assert run_batch(
        [make_judged_trace("b", ["translate"])], [*early_spans, late_first_call]
    ) == [("a", 2), ("b", 0), ("idle", 0)]


def test_tool_failures(warehouse, deliver, options, crashing):
    job = StreamingToolFailures(warehouse)
    first_batch = [
        make_tool_span("a", 0, "x", day=1),
        make_tool_span("a", 1, "x", day=30),
    ]
    spans = deliver("trace_spans", first_batch)
    crashing(lambda: job.start(spans, options))
    job.start(
        deliver(
            "trace_spans", [*first_batch, make_tool_span("b", 0, "x", "error", day=1)]
        ),
        options,
    ).awaitTermination()
    assert collect_sorted_tuples(job.read()) == [
        (date(2025, 3, 1), "x", 2, 1, 0.5),
        (date(2025, 3, 30), "x", 1, 0, 0.0),
    ]


def test_messages(warehouse, deliver, options):
    job = StreamingMessages(warehouse)
    first_batch = [
        make_event("r", 3, "echo", "hi"),
        make_event("r", 4, "m", "again"),
        make_event("r", 5, None, "x"),
    ]
    job.start(deliver("agent_events", first_batch), options).awaitTermination()
    assert job.read().count() == 3
    late_events = [
        make_event("r", 9, "echo", "hi", kind=INPUT_EVENT),
        make_event("r", 2, "m", "original"),
        make_event("r", 6, None, "x"),
    ]
    job.start(
        deliver("agent_events", first_batch + late_events), options
    ).awaitTermination()
    assert collect_sorted_tuples(job.read(), "seq", "content") == [
        (2, "original"),
        (5, "x"),
        (6, "x"),
    ]


# Event batches with nulls, duplicates and ties. The chat turns are synthetic test data.
EDGE_CASE_EVENTS = [
    [
        make_event("r", 1, "m", None),
        make_event("r", 9, "echo", "hi", kind=INPUT_EVENT),
        make_event(None, 2, "m", "b"),
    ],
    [
        make_event("r", 2, "m", "again"),
        make_event("r", 3, "echo", "hi"),
        make_event(None, 2, "m", "a"),
        make_event("r", 5, None, ""),
    ],
    [
        make_event(None, 2, "m", "c"),
        make_event("r", 5, None, ""),
        make_event("r", None, None, "x"),
        make_event("r", 0, "m", "", kind=None),
    ],
]
EDGE_CASE_MESSAGES = [(None, 2, "a"), ("r", None, "x"), ("r", 1, None), ("r", 5, "")]


def test_messages_are_deduplicated_across_restarts_without_state_store(
    warehouse, deliver, options, crashing
):
    event_stream = deliver("agent_events", EDGE_CASE_EVENTS[0])
    crashing(lambda: StreamingMessages(warehouse).start(event_stream, options))
    for events in EDGE_CASE_EVENTS[1:]:
        query = StreamingMessages(warehouse).start(
            deliver("agent_events", events), options
        )
        query.awaitTermination()
    assert (
        collect_sorted_tuples(
            StreamingMessages(warehouse).read(), "request_id", "seq", "content"
        )
        == EDGE_CASE_MESSAGES
    )
    assert not query.lastProgress["stateOperators"]


def test_compaction_keeps_first_occurrence_of_each_message(warehouse, table):
    reduced_table = ReducedTable(
        warehouse.table("sightings"), MESSAGE_KEY, first_sightings, fan_in=3
    )
    for events in (EDGE_CASE_EVENTS[0], [], *EDGE_CASE_EVENTS[1:]):
        reduced_table.upsert(get_message_occurrences(table("agent_events", events)))
    assert len(reduced_table.table.version().folders) == 2
    assert (
        collect_sorted_tuples(
            drop_echoed_inputs(reduced_table.read()), "request_id", "seq", "content"
        )
        == EDGE_CASE_MESSAGES
    )


@pytest.mark.parametrize("summarize_every", [1, 2, 16])
def test_threads(warehouse, deliver, options, crashing, summarize_every):
    job = StreamingThreads(warehouse, summarize_every=summarize_every)
    first_batch = [
        make_event("a", 0, "m", "from a", day=5),
        make_event("b", 0, "m", "from b", day=6),
        make_event("c", 0, "m", "own", thread=None),
    ]
    events = deliver("agent_events", first_batch)
    crashing(lambda: job.start(events, options))
    assert collect_sorted_tuples(job.read(), "thread_id", "first_content") == [
        ("c", "own"),
        ("thread", "from b"),
    ]

    job.start(
        deliver(
            "agent_events", [*first_batch[:2], make_event("b", 1, None, None, day=2)]
        ),
        options,
    ).awaitTermination()
    assert collect_sorted_tuples(job.read())[1] == (
        "thread",
        2,
        2,
        at(6),
        "from a",
        "assistant",
        None,
    )
    history = collect_sorted_tuples(
        job.histories(), "thread_id", "position", "content", "n_versions"
    )
    assert history == [
        ("c", 0, "own", 1),
        ("thread", 0, "from a", 2),
        ("thread", 1, None, 1),
    ]

    job.start(
        deliver("agent_events", [make_event("c", 1, "m", "edited", thread=None)]),
        options,
    ).awaitTermination()
    assert collect_sorted_tuples(job.read(), "thread_id", "first_content") == [
        ("c", "edited"),
        ("thread", "from a"),
    ]
