"""The trace queries in DuckDB SQL."""

from ragloom.queries.text_sql import entries, parsed, strip


def _content_text_sql(message: str) -> str:
    parts = f"list_filter({entries(message, '$.content')}, lambda part: json_type(part) = 'OBJECT')"
    texts = f"list_transform({parts}, lambda part: coalesce(json_extract_string(part, '$.text'), ''))"
    return f"""
    CASE WHEN json_type({message}, '$.content') = 'ARRAY' THEN coalesce(array_to_string({texts}, ' '), '')
         ELSE json_extract_string({message}, '$.content') END"""


def _first_match_sql(path: str, field: str, value: str) -> str:
    return f"list_filter({entries('payload', path)}, lambda it: json_extract_string(it, '$.{field}') = '{value}')[1]"


def _extract_payload_sql(column: str, shapes: dict[str, str], alias: str) -> str:
    when_clauses = " ".join(
        f"WHEN {message} IS NOT NULL THEN '{shape}'"
        for shape, message in shapes.items()
    )
    return f"""
SELECT request_id, shape,
       CASE WHEN shape IN ('text', 'unknown') THEN {column} ELSE nullif({strip(_content_text_sql("message"))}, '') END
           AS {alias}
FROM (
    SELECT *, coalesce({", ".join(shapes.values())}) AS message,
           CASE WHEN coalesce({column}, '') = '' OR json_type(payload) = 'NULL' THEN 'none'
                WHEN payload IS NULL THEN 'text' {when_clauses} ELSE 'unknown' END AS shape
    FROM (SELECT DISTINCT request_id, {column}, {parsed(column)} AS payload FROM raw_traces)
)"""


def _entries_with_role_sql(path: str) -> str:
    return f"nullif(list_filter({entries('payload', path)}, lambda it: json_type(it, '$.role') = 'VARCHAR'), [])"


TRACES_BY_TAG = """
SELECT request_id, row_number() OVER (ORDER BY timestamp_ms DESC, request_id) AS position,
       timestamp_ms, status, request, response
FROM (SELECT DISTINCT * EXCLUDE (tags, assessments) FROM raw_traces WHERE tags['run_id'] = 'run-02')
"""

EXTRACT_QUESTIONS = _extract_payload_sql(
    "request",
    {
        "list": _first_match_sql("$", "role", "user"),
        "input": _first_match_sql("$.input", "role", "user"),
        "messages": _first_match_sql("$.messages", "role", "user"),
    },
    "question",
)

EXTRACT_RESPONSES = _extract_payload_sql(
    "response",
    {
        "list": _first_match_sql("$", "type", "message"),
        "output": _first_match_sql("$.output", "type", "message"),
        "choices": f"""(CASE WHEN len({entries("payload", "$.choices")}) > 0
                        THEN coalesce(json_extract(payload, '$.choices[0].message'), '[]'::JSON) END)""",
    },
    "answer",
)

_PARSED_PAYLOADS = f"""
SELECT request_id, timestamp_ms, status, source, q.shape AS request_shape, question, a.shape AS response_shape, answer
FROM (SELECT DISTINCT request_id, timestamp_ms, status, tags['source'] AS source FROM raw_traces)
JOIN ({EXTRACT_QUESTIONS}) q USING (request_id)
JOIN ({EXTRACT_RESPONSES}) a USING (request_id)
"""

TRACE_PAYLOAD_AUDIT = f"""
SELECT status, request_shape, response_shape,
       count(*) AS n_traces,
       count(*) FILTER (question IS NULL) AS n_no_question,
       count(*) FILTER (answer IS NULL) AS n_no_answer,
       count(*) FILTER (question IS NOT NULL AND answer IS NOT NULL) AS n_kept
FROM ({_PARSED_PAYLOADS})
GROUP BY ALL
"""

NORMALIZE_MESSAGES = f"""
WITH requests AS (SELECT DISTINCT request_id, request, {parsed("request")} AS payload FROM raw_traces),
lists AS (
    SELECT request_id, coalesce({_entries_with_role_sql("$")}, {_entries_with_role_sql("$.input")}, {_entries_with_role_sql("$.messages")}) AS messages
    FROM requests
)
SELECT request_id, (place - 1)::INT AS message_no, json_extract_string(message, '$.role') AS role,
       {_content_text_sql("message")} AS content
FROM (SELECT request_id, unnest(messages) AS message, generate_subscripts(messages, 1) AS place FROM lists)
UNION ALL
SELECT request_id, 0, 'user', request FROM requests WHERE payload IS NULL AND request <> ''
"""

FLAT_TRACES = f"""
SELECT request_id AS trace_id, question, answer AS response, epoch_ms(timestamp_ms) AT TIME ZONE 'UTC' AS ts
FROM ({_PARSED_PAYLOADS})
WHERE question IS NOT NULL AND answer IS NOT NULL
"""

LOAD_PRODUCTION_TRACES = f"""
SELECT trace_id, question, response, ts FROM production_traces
UNION ALL
{FLAT_TRACES} AND source = 'chat' AND request_id NOT IN (SELECT trace_id FROM production_traces)
"""

SPAN_TREE_PATHS = """
WITH RECURSIVE spans AS (SELECT DISTINCT trace_id, span_no, parent_no, name, span_type FROM trace_spans),
rooted AS (
    SELECT trace_id, span_no, span_type, 0 AS depth, name AS path, NULL::BIGINT AS agent_no
    FROM spans WHERE parent_no IS NULL
    UNION ALL
    SELECT child.trace_id, child.span_no, child.span_type, parent.depth + 1, parent.path || '/' || child.name,
           CASE WHEN parent.span_type = 'AGENT' THEN parent.span_no ELSE parent.agent_no END
    FROM rooted parent JOIN spans child ON child.trace_id = parent.trace_id AND child.parent_no = parent.span_no
)
SELECT trace_id, span_no, span_type, depth, path, agent_no
FROM spans LEFT JOIN rooted USING (trace_id, span_no, span_type)
"""

SEARCH_TRACES = """
SELECT trace_id, question, response, ts,
       question ILIKE '%rate_limit%' AS in_question, response ILIKE '%rate_limit%' AS in_response
FROM production_traces
WHERE in_question OR in_response
"""

SEARCH_PAGE_COUNTS = """
SELECT term, count(trace_id) AS n_traces, greatest((count(trace_id) + 24) // 25, 1) AS n_pages
FROM unnest(['', 'quota', 'START.', 'rate_limit', '100%', 'user''s', 'café', 'no such phrase']) terms(term)
LEFT JOIN production_traces ON question ILIKE '%' || term || '%' OR response ILIKE '%' || term || '%'
GROUP BY term
"""

PENDING_REVIEWS_PER_TRACE = """
SELECT *, (SELECT count(*) FROM review_queue r WHERE r.trace_id = t.trace_id AND r.status = 'pending') AS reviews
FROM (SELECT DISTINCT trace_id, question, response, ts FROM production_traces) t
"""

BROWSE_TRACES = f"""
WITH matches AS (
    SELECT *, count(*) OVER (PARTITION BY request_no) AS n_matches,
           row_number() OVER (PARTITION BY request_no ORDER BY ts DESC, trace_id, question, response) - 1 AS place
    FROM (VALUES (1, '', 0), (2, '', 3), (3, 'quota', 1), (4, 'start.', 1000000), (5, 'rate_limit', 0))
        requests(request_no, term, wanted)
    JOIN ({PENDING_REVIEWS_PER_TRACE}) ON question ILIKE '%' || term || '%' OR response ILIKE '%' || term || '%'
)
SELECT request_no, (place - place // 25 * 25 + 1)::INT AS position, (place // 25)::INT AS page,
       trace_id, question, response, ts, reviews
FROM matches
WHERE place // 25 = least(wanted, (n_matches - 1) // 25)
"""

LATEST_TRACE_PREVIEW = """
SELECT (row_number() OVER (ORDER BY ts DESC, trace_id, question, response))::INT AS position, trace_id,
       left(question, 80) AS question_preview, left(response, 120) AS response_preview, ts,
       count(*) OVER () AS total_rows
FROM production_traces
QUALIFY position <= 10
"""
