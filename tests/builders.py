"""Factories for stub models and synthetic trace and message log rows."""

import json

from ragloom.models.embedding import HashingEmbedder
from ragloom.operators.messages import OUTPUT_DONE_EVENT
from ragloom.operators.tool_usage import TOOL_CATALOGUE
from tests.support import at


def make_strict_embedder(*allowed_texts, name=None):
    """Build a hashing embedder that fails on any text not in ``allowed_texts``."""
    embedder = HashingEmbedder()

    def model(texts):
        assert set(texts) <= set(allowed_texts), texts
        return embedder(texts)

    model.name, model.dimensions = name or embedder.name, embedder.dimensions
    return model


def make_judged_trace(request_id, required=(), response=None, **tags):
    """Build a raw trace whose judge assessments mark only the tools in ``required`` as required."""
    assessments = [
        {
            "name": f"{tool}_requirement_judge",
            "reply": "[[required]]" if tool in required else "[[not_required]]",
        }
        for tool in TOOL_CATALOGUE
    ]
    return {
        "request_id": request_id,
        "response": response,
        "tags": list(tags.items()),
        "assessments": assessments,
    }


def make_tool_span(trace_id, span_no, tool, status="success", value="", day=1):
    outputs = json.dumps(
        {"name": tool, "status": status, "content": json.dumps({"value": value})}
    )
    return trace_id, span_no, None, "span", "TOOL", at(day, 23), None, outputs


def make_retriever_span(trace_id, span_no, query, *passages):
    outputs = json.dumps({"results": [{"content": passage} for passage in passages]})
    return (
        trace_id,
        span_no,
        None,
        "span",
        "RETRIEVER",
        at(1),
        json.dumps({"query": query}),
        outputs,
    )


def make_event(
    request_id,
    seq,
    message_id,
    content,
    *,
    kind=OUTPUT_DONE_EVENT,
    thread="thread",
    day=1,
):
    return (
        request_id,
        seq,
        thread,
        at(day),
        kind,
        message_id,
        "assistant",
        content,
        None,
    )
