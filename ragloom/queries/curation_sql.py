"""DuckDB reference SQL for the curation queries."""

from ragloom.queries.text_sql import strip
from ragloom.queries.traces_sql import LOAD_PRODUCTION_TRACES

_LATEST_FIRST = "submitted_at DESC, reviewer DESC, expected_response DESC"
_IS_GOLDEN = "question IN (SELECT inputs.question FROM golden_set WHERE inputs.question IS NOT NULL)"


def _candidates(min_approvals: int, queue: str = "review_queue") -> str:
    return f"""
SELECT trace_id, expected_response, reviewer, submitted_at, count(*) OVER (PARTITION BY trace_id) AS approval_count
FROM {queue}
WHERE status = 'pending'
QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY {_LATEST_FIRST}) = 1 AND approval_count >= {min_approvals}
"""


SUBMIT_REVIEWS = f"""
SELECT trace_id, reviewer, expected_response, submitted_at, status FROM review_queue
UNION ALL
SELECT request_id, coalesce(entry.source_id, 'unknown'), {strip("entry.reply")} AS answer,
       TIMESTAMPTZ '2025-04-01 00:00:00+00', 'pending'
FROM (SELECT request_id, unnest(assessments) AS entry FROM (SELECT DISTINCT request_id, assessments FROM raw_traces))
WHERE entry.name = 'expected_response' AND answer <> ''
"""

REVIEW_CONSENSUS = _candidates(2)

WINNING_ANSWERS = f"SELECT * EXCLUDE (reviewer) FROM ({REVIEW_CONSENSUS})"

MARK_REVIEWS_MERGED = """
SELECT trace_id, reviewer, expected_response, submitted_at,
       CASE WHEN status = 'pending' AND count(*) OVER (PARTITION BY trace_id, status) >= 2 THEN 'merged'
            ELSE status END AS status
FROM review_queue
"""

REVIEW_QUEUE_SUMMARY = """
SELECT status, count(*) AS total_rows, count(DISTINCT trace_id) AS unique_traces FROM review_queue GROUP BY status
"""

REPLAY_DAILY_MERGES = f"""
WITH RECURSIVE days AS (
    SELECT trace_id, ((submitted_at AT TIME ZONE 'UTC') - INTERVAL 2 HOUR)::DATE + 1 AS run_date, count(*) AS arrived,
           first(expected_response ORDER BY {_LATEST_FIRST}) AS expected_response
    FROM review_queue
    GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY run_date) AS step FROM days),
runs AS (
    SELECT *, arrived AS waiting FROM numbered WHERE step = 1
    UNION ALL
    SELECT today.*, today.arrived + CASE WHEN earlier.waiting >= 2 THEN 0 ELSE earlier.waiting END
    FROM runs earlier JOIN numbered today ON today.trace_id = earlier.trace_id AND today.step = earlier.step + 1
)
SELECT trace_id, run_date, waiting AS approval_count, expected_response FROM runs WHERE waiting >= 2
"""

MERGE_REVIEWED_TRACES = f"""
SELECT inputs.question, expectations.expected_response, false AS added FROM golden_set
UNION ALL
SELECT question, expected_response, true
FROM ({_candidates(1)}) JOIN (SELECT DISTINCT trace_id, question FROM production_traces) USING (trace_id)
WHERE NOT {_IS_GOLDEN}
"""

PROMOTE_ONE_PER_QUESTION = f"""
SELECT question, trace_id, expected_response, approval_count, count(*) OVER (PARTITION BY question) AS n_candidates
FROM ({REVIEW_CONSENSUS}) JOIN (SELECT DISTINCT trace_id, question FROM production_traces) USING (trace_id)
WHERE NOT {_IS_GOLDEN}
QUALIFY row_number() OVER (PARTITION BY question ORDER BY submitted_at DESC, trace_id) = 1
"""

TRACES_TO_GOLDEN_SET = f"""
WITH queue AS ({SUBMIT_REVIEWS}),
asked AS (
    SELECT trace_id, count(DISTINCT question) FILTER (NOT {_IS_GOLDEN}) AS n_new
    FROM ({LOAD_PRODUCTION_TRACES})
    GROUP BY trace_id
)
SELECT trace_id, approval_count, expected_response,
       CASE WHEN n_new IS NULL THEN 'no_trace' WHEN n_new = 0 THEN 'already_golden' ELSE 'inserted' END AS outcome,
       coalesce(n_new, 0) AS n_inserted
FROM ({_candidates(1, "queue")}) LEFT JOIN asked USING (trace_id)
"""

UPSERT_GOLDEN_SET = """
WITH stored AS (
    SELECT inputs.question, max(expectations.expected_response) AS answer FROM golden_set GROUP BY ALL
),
supplied AS (
    SELECT request AS question,
           first(expected_response ORDER BY question_id DESC) FILTER (expected_response IS NOT NULL) AS answer
    FROM eval_questions
    GROUP BY ALL
)
SELECT question, coalesce(supplied.answer, stored.answer) AS expected_response,
       CASE WHEN stored.question IS NULL THEN 'inserted' WHEN supplied.answer IS NOT NULL THEN 'updated'
            ELSE 'kept' END AS origin
FROM stored FULL JOIN supplied USING (question)
WHERE question IS NOT NULL
"""

GOLDEN_RECORDS_SAMPLE = """
SELECT question_id, {'question': request} AS inputs, {'expected_response': expected_response} AS expectations, retriever
FROM eval_questions
WHERE request IS NOT NULL
ORDER BY request, question_id
LIMIT 100
"""

UNCOVERED_QUESTIONS = f"""
WITH asked AS (
    SELECT question, trace_id, max(ts) AS ts FROM production_traces WHERE NOT {_IS_GOLDEN} GROUP BY ALL
),
pending AS (SELECT trace_id, count(*) AS reviews FROM review_queue WHERE status = 'pending' GROUP BY trace_id)
SELECT question, (row_number() OVER (ORDER BY count(*) DESC, question))::INT AS position, count(*) AS n_traces,
       max(ts) AS last_asked, coalesce(sum(reviews), 0)::BIGINT AS pending_reviews
FROM asked LEFT JOIN pending USING (trace_id)
GROUP BY question
QUALIFY position <= 100
"""

CURATED_TABLE_COUNTS = f"""
WITH traces AS MATERIALIZED ({LOAD_PRODUCTION_TRACES}),
queue AS MATERIALIZED ({SUBMIT_REVIEWS}),
merged AS (
    SELECT inputs.question FROM golden_set
    UNION ALL
    SELECT question FROM (SELECT DISTINCT trace_id, question FROM traces)
    WHERE trace_id IN (SELECT trace_id FROM queue WHERE status = 'pending') AND NOT {_IS_GOLDEN}
),
states(steps, table_name, n_rows, n_keys, n_pending) AS (
    SELECT [0], 'production_traces', count(*), count(DISTINCT trace_id), NULL FROM production_traces
    UNION ALL SELECT [1, 2, 3, 4], 'production_traces', count(*), count(DISTINCT trace_id), NULL FROM traces
    UNION ALL SELECT [0, 1], 'review_queue', count(*), count(DISTINCT trace_id), count(*) FILTER (status = 'pending')
              FROM review_queue
    UNION ALL SELECT [2], 'review_queue', count(*), count(DISTINCT trace_id), count(*) FILTER (status = 'pending')
              FROM queue
    UNION ALL SELECT [3, 4], 'review_queue', count(*), count(DISTINCT trace_id), 0 FROM queue
    UNION ALL SELECT [0, 1, 2], 'golden_set', count(*), count(DISTINCT inputs.question), NULL FROM golden_set
    UNION ALL SELECT [3], 'golden_set', count(*), count(DISTINCT question), NULL FROM merged
    UNION ALL SELECT [4], 'golden_set', count(question), count(question), NULL
              FROM (SELECT question FROM merged UNION SELECT request FROM eval_questions)
)
SELECT unnest(steps) AS step_no, * EXCLUDE (steps) FROM states
"""
