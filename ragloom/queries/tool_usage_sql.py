"""DuckDB SQL equivalents of the tool queries."""

from ragloom.queries.text_sql import parsed, tokenize_sql

DEPLOY_TOOL_FUNCTIONS = f"""
SELECT id, len({tokenize_sql("content")})::INT AS n_words,
       CASE WHEN content IS NOT NULL THEN coalesce(array_to_string({tokenize_sql("content")}[1:12], ' '), '') END AS lead_text
FROM doc_chunks
"""

TOOL_CALLS = f"""
SELECT trace_id, span_no,
       json_extract_string(output, '$.tool_call_id') AS tool_call_id,
       coalesce(json_extract_string(output, '$.name'), name) AS tool_name,
       json_extract_string({parsed("json_extract_string(output, '$.content')")}, '$.value') AS tool_response,
       json_extract_string(output, '$.status') AS tool_status,
       CASE WHEN NOT contains(tool_name, 'execute_python_code') THEN tool_status
            WHEN contains(tool_response, 'Python code execution failed') THEN 'failed'
            ELSE 'success' END AS outcome
FROM (SELECT DISTINCT trace_id, span_no, name, {parsed("outputs")} AS output FROM trace_spans WHERE span_type = 'TOOL')
"""

PARSE_JUDGE_REPLIES = r"""
SELECT request_id, tool_name, coalesce(len(replies), 0)::INT AS n_replies,
       CASE WHEN n_replies = 0 THEN 'unjudged'
            ELSE coalesce(nullif(regexp_extract(replies[-1].reply, '\[\[((not_)?required)\]\]', 1), ''), 'error') END
           AS verdict
FROM (
    SELECT *, list_filter(assessments, lambda it: it.name = tool_name || '_requirement_judge') AS replies
    FROM (
        SELECT DISTINCT request_id, assessments,
               unnest(['execute_python_code', 'summarize', 'translate', 'vector_search_retriever']) AS tool_name
        FROM raw_traces
    )
)
"""

_REQUIREMENTS = f"""
SELECT request_id AS trace_id, tool_name, verdict = 'required' AS needed
FROM ({PARSE_JUDGE_REPLIES})
QUALIFY bool_and(verdict IN ('required', 'not_required')) OVER (PARTITION BY request_id)
"""

TOOL_USAGE_MATCH = f"""
WITH requirements AS ({_REQUIREMENTS}),
used AS (
    SELECT trace_id, tool_name, count(*) AS calls, first(coalesce(outcome, '') ORDER BY span_no) AS first_outcome
    FROM ({TOOL_CALLS})
    WHERE trace_id IN (SELECT trace_id FROM requirements)
    GROUP BY ALL
)
SELECT trace_id, tool_name, coalesce(needed, false) AS required, coalesce(calls, 0)::INT AS n_calls,
       (required AND n_calls > 0)::INT AS n_correct, n_calls - n_correct AS n_incorrect,
       (n_correct = 1 AND first_outcome <> 'success')::INT AS n_failed, (n_calls = 0)::INT AS n_missing
FROM requirements FULL JOIN used USING (trace_id, tool_name)
WHERE needed OR calls > 0
"""

TOOL_USAGE_VERDICTS = f"""
WITH totals AS (
    SELECT trace_id, coalesce(sum(n_incorrect + n_failed + n_missing), 0)::INT AS mistakes
    FROM (SELECT DISTINCT trace_id FROM ({_REQUIREMENTS})) LEFT JOIN ({TOOL_USAGE_MATCH}) USING (trace_id)
    GROUP BY trace_id
)
SELECT trace_id, mistakes, mistakes = 0 AS passed,
       CASE WHEN mistakes = 0 THEN 'Used required tools properly. No feedback needed.'
            WHEN mistakes > 0 THEN 'Incorrectly used tools. Check metadata for more information. ' END AS rationale
FROM (SELECT DISTINCT request_id AS trace_id FROM raw_traces) LEFT JOIN totals USING (trace_id)
"""

JUDGED_TOOL_USAGE = f"SELECT trace_id, mistakes, passed FROM ({TOOL_USAGE_VERDICTS}) WHERE mistakes IS NOT NULL"

DAILY_TOOL_FAILURES = f"""
SELECT (started_at AT TIME ZONE 'UTC')::DATE AS call_date, tool_name, count(*) AS n_calls,
       count(*) FILTER (outcome IS DISTINCT FROM 'success') AS n_failed, n_failed / n_calls AS failure_rate
FROM ({TOOL_CALLS}) JOIN (SELECT DISTINCT trace_id, span_no, started_at FROM trace_spans) USING (trace_id, span_no)
GROUP BY call_date, tool_name
"""
