"""Generates edge-case variants of the test tables, preserving only their key and non-null constraints."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

# Per table: nullable columns, key columns (rows sharing a key must be identical), and whether duplicates are allowed.
_MUTATION_RULES = {
    "web_responses": (["status", "content_type", "body"], ["url", "attempt"], False),
    "pages": (["url", "html"], ["page_id"], False),
    "documents": (["text"], ["doc_id"], False),
    "raw_docs": (["text"], ["url", "text"], True),
    "doc_chunks": (["url", "content"], ["id"], False),
    "chunk_index": (["url", "content", "embedding"], ["id"], False),
    "chunk_changes": (
        ["url", "content"],
        ["id", "change_type", "commit_version"],
        True,
    ),
    "raw_traces": (
        ["request", "response", "tags", "assessments"],
        ["request_id"],
        True,
    ),
    "trace_spans": (["parent_no", "inputs", "outputs"], ["trace_id", "span_no"], True),
    "production_traces": ([], [], True),
    "review_queue": ([], [], True),
    "golden_set": (["inputs", "expectations"], ["inputs", "expectations"], True),
    "eval_questions": (
        ["request", "expected_response", "retriever", "source_url", "embedding"],
        ["question_id"],
        False,
    ),
    "agent_events": (
        ["conversation_id", "message_id", "role", "content", "custom_inputs"],
        ["request_id", "seq"],
        True,
    ),
}


def _make_span(trace_id, span_no, parent_no, span_type="AGENT", **payloads):
    identifiers = {
        "trace_id": trace_id,
        "span_no": span_no,
        "parent_no": parent_no,
        "name": f"step/{span_no}",
    }
    return {
        **identifiers,
        "span_type": span_type,
        "started_at": at(1, 23, 59),
        **payloads,
    }


def _make_trace(request_id, request, response, **tags):
    payloads = {
        "request": request,
        "response": response,
        "tags": list({"source": "chat", **tags}.items()),
    }
    return {
        "request_id": request_id,
        "timestamp_ms": 1740787200000,
        "status": "OK",
        **payloads,
    }


def _make_review(trace_id, reviewer, answer, submitted_at, status="pending"):
    columns = ("trace_id", "reviewer", "expected_response", "submitted_at", "status")
    return dict(zip(columns, (trace_id, reviewer, answer, submitted_at, status)))


# All of these rows, including the chat turns and malformed payloads, are synthetic test data.
_EDGE_CASE_ROWS = {
    "doc_chunks": [
        {"id": -1, "retriever": "", "url": "", "content": ""},
        {"id": -2, "retriever": "Guides/ä=%", "content": "?! …"},
        {"id": -3, "retriever": "guides", "content": "\u3000\x85 \xa0"},
    ],
    "chunk_index": [
        {"id": -1, "retriever": "", "embedding": [1.0] * 63 + [None]},
        {"id": -2, "retriever": "guides", "embedding": [1.0] * 63 + [-math.inf]},
        {"id": -4, "retriever": "guides", "embedding": []},
        {"id": -5, "retriever": "guides", "embedding": [-0.0] * 64},
        {"id": -6, "retriever": "guides", "content": "huge", "embedding": [3e38] * 64},
        {"id": -7, "retriever": "guides", "content": "tiny", "embedding": [1e-44] * 64},
    ],
    "eval_questions": [
        {
            "question_id": -1,
            "request": "",
            "retriever": "guides",
            "embedding": [2.0] * 64,
        },
        {
            "question_id": -2,
            "request": "100% {of} %s\\ it's",
            "retriever": "",
            "embedding": [math.inf] * 64,
        },
    ],
    "golden_set": [
        {"inputs": {"question": "Summarize {this}: 100% of the docs\n\nQuestion: %s"}}
    ],
    "raw_traces": [
        _make_trace("", "12 monkeys", '{"choices":[null]}'),
        _make_trace(
            "odd-1",
            '[{"role":"user","content":"a"}] and more',
            '"just a string"',
            run_id="run-00",
            record_id="r",
        ),
        _make_trace(
            "odd-2",
            '{"input":[{"role":7},[],{"role":"user","content":true}]}',
            " ",
            run_id="run-02",
        ),
        _make_trace(
            "odd-3",
            " null ",
            '{"output":{},"choices":[{"message":{"content":[{"text":null},{"text":"b"}]}}]}',
        ),
    ],
    "trace_spans": [
        _make_span("ring", 0, 1),
        _make_span("ring", 1, 0),
        _make_span("ring", 2, 2),
        _make_span(
            "ring", 3, 1, "TOOL", outputs='{"name":"summarize","status":"success"} x'
        ),
        _make_span("upwards", -5, 2**40, "TOOL", outputs='["name"]'),
        _make_span("upwards", 2**40, 2**62),
        _make_span("upwards", 2**62, None),
        _make_span(
            "odd-1",
            0,
            None,
            "RETRIEVER",
            inputs='{"query":"?"}',
            outputs='{"results":[7,null,{"url":"u"}]}',
        ),
        _make_span(
            "odd-1",
            1,
            0,
            "RETRIEVER",
            inputs='{"query":5}',
            outputs='{"results":{"content":"just"}}',
        ),
    ],
    "review_queue": [
        _make_review("edge", "a", "just before", at(3, 1, 59)),
        _make_review("edge", "a", "on the hour", at(3, 2)),
        _make_review("edge", "\U0001f642", "astral", at(5)),
        _make_review("edge", "\uffee", "basic plane", at(5)),
        _make_review("edge", "a", "other status", at(6), "Pending"),
    ],
}

_TEXTS = ["", "a", "A", "a ", "\uffee", "\U0001f642"]
_OPTIONAL_TEXTS = [None, *_TEXTS]
_TIMES = [at(1, 1), at(1, 2), at(2, 2), at(30)]
_EMBEDDINGS = [[0.5] * 64, [4.0] * 64, [-1.0] * 64, [1.0, -1.0] * 32]
_CHUNK_VALUES = {
    "id": range(-140, -100),
    "retriever": ["api", "tied"],
    "url": [None, "a"],
    "content": _OPTIONAL_TEXTS,
}

# Random rows are sampled from these small value sets to force key collisions and exercise every tie-breaking rule.
_LOW_CARDINALITY_VALUES = {
    "doc_chunks": _CHUNK_VALUES,
    "chunk_index": {**_CHUNK_VALUES, "embedding": _EMBEDDINGS},
    "chunk_changes": {
        **_CHUNK_VALUES,
        "change_type": [
            "insert",
            "update_preimage",
            "update_postimage",
            "delete",
            "Delete",
        ],
        "commit_version": [-1, 0, 1],
        "commit_ts": _TIMES,
    },
    "production_traces": {
        "trace_id": [*_TEXTS, *"bcdef"],
        "question": _TEXTS,
        "response": _TEXTS,
        "ts": _TIMES,
    },
    "review_queue": {
        "trace_id": [*_TEXTS, *"defghijklmnopq"],
        "reviewer": _TEXTS,
        "expected_response": _TEXTS,
        "submitted_at": _TIMES,
        "status": ["pending", "merged"],
    },
    "golden_set": {
        "inputs": [{"question": text} for text in (None, "", "a")],
        "expectations": [{"expected_response": text} for text in _OPTIONAL_TEXTS],
    },
    "eval_questions": {
        "question_id": range(-120, -100),
        "request": _OPTIONAL_TEXTS,
        "expected_response": _OPTIONAL_TEXTS,
        "retriever": _CHUNK_VALUES["retriever"],
        "source_url": _CHUNK_VALUES["url"],
        "embedding": _EMBEDDINGS,
    },
    "agent_events": {
        "request_id": _TEXTS,
        "seq": range(-3, 15),
        "conversation_id": [None, "", "a"],
        "event_ts": _TIMES,
        "event_type": [
            "input",
            "response.output_item.done",
            "response.output_text.delta",
        ],
        "message_id": _OPTIONAL_TEXTS,
        "role": _OPTIONAL_TEXTS,
        "content": _OPTIONAL_TEXTS,
        "custom_inputs": [None, None, "", "{}"],
    },
}


def write_edge_case_tables(source: str, target: Path) -> None:
    """Write an edge-case variant of every table in ``source`` to ``target``."""
    for name, (nullable, key_columns, allow_duplicates) in _MUTATION_RULES.items():
        original = pq.read_table(f"{source}/{name}.parquet")
        rows = [
            _inject_nulls(name, row, nullable, key_columns)
            for row in original.to_pylist()
        ] + _EDGE_CASE_ROWS.get(name, [])
        rng = random.Random(name)
        if name in _LOW_CARDINALITY_VALUES:
            rows += _generate_low_cardinality_rows(
                _LOW_CARDINALITY_VALUES[name], key_columns, rng
            )
        if allow_duplicates:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target / f"{name}.parquet"
        )


def _generate_low_cardinality_rows(
    values: dict, key_columns: list[str], rng: random.Random
) -> list[dict]:
    sampled_rows = [
        {column: rng.choice(choices) for column, choices in values.items()}
        for _ in range(150)
    ]
    return list(
        {
            repr([row[column] for column in key_columns or values]): row
            for row in sampled_rows
        }.values()
    )


def _inject_nulls(
    table_name: str, row: dict, nullable: list[str], key_columns: list[str]
) -> dict:
    rng = random.Random(repr([table_name, *(row[column] for column in key_columns)]))
    return row | {column: None for column in nullable if rng.random() < 0.03}
