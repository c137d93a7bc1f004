"""DuckDB SQL equivalents of the evaluation queries, using the word-overlap judges."""

from ragloom.queries.text_sql import entries, parsed, words
from ragloom.queries.tool_usage_sql import TOOL_USAGE_VERDICTS
from ragloom.queries.traces_sql import EXTRACT_RESPONSES

RETRIEVALS = f"""
SELECT trace_id, span_no, {entries("output", "$.results")} AS results,
       CASE WHEN json_type(input, '$.query') = 'VARCHAR' THEN json_extract_string(input, '$.query') END AS query
FROM (
    SELECT DISTINCT trace_id, span_no, {parsed("inputs")} AS input, {parsed("outputs")} AS output
    FROM trace_spans
    WHERE span_type = 'RETRIEVER'
)
"""

_RESULT_WORDS = words("json_extract_string(result, '$.content')")

RETRIEVAL_RELEVANCE = f"""
SELECT trace_id, span_no, len(shared)::INT AS n_results,
       len(list_filter(shared, lambda n: n >= 1 AND 2 * n >= len(asked)))::INT AS n_relevant,
       len(list_filter(shared, lambda n: n >= 1 AND 2 * n >= len(asked))) / nullif(len(shared), 0) AS relevance
FROM (
    SELECT *, CASE WHEN query IS NOT NULL
                   THEN list_transform(results, lambda result: len(list_intersect(asked, {_RESULT_WORDS}))) END
              AS shared
    FROM (SELECT *, {words("query")} AS asked FROM ({RETRIEVALS}))
)
"""

RETRIEVAL_GROUNDEDNESS = f"""
WITH contexts AS (
    SELECT trace_id, flatten(list(flatten(list_transform(results, lambda result: {_RESULT_WORDS})))) AS known
    FROM ({RETRIEVALS})
    GROUP BY trace_id
),
counts AS (
    SELECT trace_id, len({words("answer")})::INT AS n_words,
           len(list_intersect({words("answer")}, known))::INT AS n_supported
    FROM contexts JOIN ({EXTRACT_RESPONSES}) ON request_id = trace_id
)
SELECT *, CASE WHEN n_words > 0 THEN 100 * n_supported >= 80 * n_words END AS grounded FROM counts
"""

CUSTOM_SCORER_FEEDBACK = f"""
WITH records AS (
    SELECT trace_id, response, expected, {words("response")} AS given, {words("expected")} AS wanted
    FROM (
        SELECT * FROM production_traces
        QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY ts DESC, question DESC, response DESC) = 1
    )
    JOIN (SELECT inputs.question, max(expectations.expected_response) AS expected FROM golden_set GROUP BY ALL)
        USING (question)
)
SELECT trace_id, 'contains_expected' AS scorer, contains(response, expected)::DOUBLE AS score,
       expected IS NULL AS failed
FROM records
UNION ALL
SELECT trace_id, 'word_f1',
       CASE WHEN expected IS NOT NULL
            THEN 2 * len(list_intersect(given, wanted)) / greatest(len(given) + len(wanted), 1) END,
       expected IS NULL
FROM records
"""

EVALUATION_RUN_METRICS = f"""
WITH scores AS (
    SELECT trace_id, 'retrieval_relevance' AS scorer, avg(relevance) AS score FROM ({RETRIEVAL_RELEVANCE}) GROUP BY ALL
    UNION ALL
    SELECT trace_id, 'retrieval_groundedness', grounded::DOUBLE FROM ({RETRIEVAL_GROUNDEDNESS})
    UNION ALL
    SELECT trace_id, 'tool_usage', passed::DOUBLE FROM ({TOOL_USAGE_VERDICTS})
),
due AS (
    SELECT DISTINCT request_id AS trace_id, tags['run_id'] AS run_id,
           unnest(['retrieval_relevance', 'retrieval_groundedness', 'tool_usage']) AS scorer
    FROM raw_traces
    WHERE tags['run_id'] IS NOT NULL
)
SELECT run_id, scorer, count(score) AS n_scored, count(*) - count(score) AS n_unscored, avg(score) AS mean_score
FROM due LEFT JOIN scores USING (trace_id, scorer)
GROUP BY ALL
"""

COMPARE_EVALUATION_RUNS = f"""
WITH members AS (
    SELECT DISTINCT request_id AS trace_id, tags['run_id'] AS run_id, tags['record_id'] AS record_id
    FROM raw_traces
    WHERE tags['run_id'] IS NOT NULL AND tags['record_id'] IS NOT NULL
),
scores AS (
    SELECT run_id, record_id, sum(n_relevant) AS relevant, sum(n_results) AS results
    FROM members JOIN ({RETRIEVAL_RELEVANCE}) USING (trace_id)
    GROUP BY ALL
    HAVING sum(n_results) > 0
),
steps AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id FROM (SELECT DISTINCT run_id FROM members)
),
pairs AS (
    SELECT steps.run_id, earlier.relevant / earlier.results AS score_before,
           later.relevant / later.results AS score_after,
           later.relevant * earlier.results - earlier.relevant * later.results AS gain
    FROM steps
    JOIN scores later ON later.run_id = steps.run_id
    JOIN scores earlier ON earlier.run_id = steps.previous_run_id AND earlier.record_id = later.record_id
)
SELECT run_id, previous_run_id, count(gain) AS n_paired, count(*) FILTER (gain > 0) AS n_better,
       count(*) FILTER (gain < 0) AS n_worse, count(*) FILTER (gain = 0) AS n_same,
       avg(score_before) AS mean_before, avg(score_after) AS mean_after
FROM steps LEFT JOIN pairs USING (run_id)
WHERE previous_run_id IS NOT NULL
GROUP BY ALL
"""
