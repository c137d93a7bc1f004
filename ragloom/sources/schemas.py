"""Input table schemas. Streaming reads require them, and batch reads use them to skip schema inference."""

# The length of a valid embedding in chunk_index and eval_questions.
EMBEDDING_DIMENSIONS = 64

_CHUNK_SCHEMA = "id bigint, retriever string, url string, content string"

SCHEMAS = {
    "web_responses": "url string, attempt int, status int, content_type string, body binary",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string",
    "raw_docs": "url string, text string",
    "doc_chunks": _CHUNK_SCHEMA,
    "chunk_index": f"{_CHUNK_SCHEMA}, embedding array<float>",
    "chunk_changes": f"{_CHUNK_SCHEMA}, change_type string, commit_version bigint, commit_ts timestamp_ltz",
    "raw_traces": (
        "request_id string, timestamp_ms bigint, status string, request string, response string, "
        "tags map<string,string>, "
        "assessments array<struct<name:string,result_no:int,source_id:string,reply:string>>"
    ),
    "trace_spans": (
        "trace_id string, span_no bigint, parent_no bigint, name string, span_type string, "
        "started_at timestamp_ltz, inputs string, outputs string"
    ),
    "production_traces": (
        "trace_id string not null, question string not null, response string not null, "
        "ts timestamp_ltz not null"
    ),
    "review_queue": (
        "trace_id string not null, reviewer string not null, expected_response string not null, "
        "submitted_at timestamp_ltz not null, status string not null"
    ),
    "golden_set": "inputs struct<question:string>, expectations struct<expected_response:string>",
    "eval_questions": (
        "question_id bigint, request string, expected_response string, retriever string, "
        "source_url string, embedding array<float>"
    ),
    "agent_events": (
        "request_id string, seq int, conversation_id string, event_ts timestamp_ltz, event_type string, "
        "message_id string, role string, content string, custom_inputs string"
    ),
}
