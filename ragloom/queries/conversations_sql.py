"""DuckDB reference SQL for the conversation queries."""

ROUTE_REQUESTS = """
WITH last_inputs AS (
    SELECT request_id, lower(content) AS text FROM agent_events
    WHERE event_type = 'input'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq DESC) = 1
)
SELECT request_id, coalesce(named, 'billing') AS branch, named IS NOT NULL AS matched
FROM (
    SELECT request_id, list_filter(['billing', 'search', 'account'], lambda name: contains(text, name))[1] AS named
    FROM (SELECT DISTINCT request_id FROM agent_events) LEFT JOIN last_inputs USING (request_id)
)
"""

DEDUP_AGENT_MESSAGES = """
SELECT DISTINCT request_id, seq, message_id, role, content
FROM agent_events report
WHERE event_type = 'response.output_item.done' AND NOT EXISTS (
    SELECT 1 FROM agent_events other
    WHERE other.request_id = report.request_id AND other.message_id = report.message_id
      AND (other.event_type = 'input' OR (other.event_type = report.event_type AND other.seq < report.seq))
)
"""

ASSEMBLE_RESPONSES = f"""
WITH requests AS (
    SELECT request_id, first(custom_inputs ORDER BY seq) FILTER (custom_inputs IS NOT NULL) AS custom_outputs
    FROM agent_events
    GROUP BY request_id
),
outputs AS (
    SELECT request_id, list(struct_pack(message_id, role, content) ORDER BY seq) AS items
    FROM ({DEDUP_AGENT_MESSAGES})
    GROUP BY request_id
)
SELECT request_id, coalesce(len(items), 0)::INT AS n_items, coalesce(items, []) AS output_items, custom_outputs
FROM requests LEFT JOIN outputs USING (request_id)
"""

_THREAD_EVENTS = """
SELECT DISTINCT coalesce(conversation_id, request_id) AS thread_id, request_id, seq, event_ts, message_id, role, content
FROM agent_events
WHERE event_type IN ('input', 'response.output_item.done')
"""

THREAD_HISTORY = f"""
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY started, request_id, seq) AS place
    FROM (SELECT *, min(event_ts) OVER (PARTITION BY thread_id, request_id) AS started FROM ({_THREAD_EVENTS}))
),
messages AS (
    SELECT *, min(place) OVER message AS first_place, count(*) OVER message AS n_versions
    FROM ordered
    WINDOW message AS (PARTITION BY thread_id, message_id, CASE WHEN message_id IS NULL THEN place END)
    QUALIFY place = max(place) OVER message
)
SELECT thread_id, row_number() OVER (PARTITION BY thread_id ORDER BY first_place) - 1 AS position,
       message_id, role, content, n_versions
FROM messages
"""

THREAD_SUMMARIES = f"""
WITH history AS ({THREAD_HISTORY}),
threads AS (
    SELECT thread_id, count(DISTINCT request_id) AS n_requests, max(event_ts) AS last_event_ts
    FROM ({_THREAD_EVENTS})
    GROUP BY thread_id
),
ends AS (SELECT * FROM history QUALIFY position = max(position) OVER (PARTITION BY thread_id))
SELECT thread_id, n_requests, ends.position + 1 AS n_messages, last_event_ts, starts.content AS first_content,
       ends.role AS last_role, ends.content AS last_content
FROM threads JOIN ends USING (thread_id) JOIN (SELECT * FROM history WHERE position = 0) starts USING (thread_id)
"""
