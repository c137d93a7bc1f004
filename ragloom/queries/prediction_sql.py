"""DuckDB SQL equivalents of the prediction queries, reproducing the offline stub models."""

from ragloom.queries.retrieval_sql import ranked_candidates_sql
from ragloom.queries.text_sql import tokenize_sql

BATCH_PREDICT = f"""
WITH hits AS (
    SELECT * FROM ({ranked_candidates_sql("q.retriever = c.retriever AND c.content IS NOT NULL")}) WHERE rank <= 5
)
SELECT question_id, request AS question, count(id)::INT AS n_hits,
       coalesce(string_agg(content, chr(10) || chr(10) ORDER BY rank), '') AS context,
       first(content ORDER BY rank) AS answer
FROM eval_questions LEFT JOIN hits USING (question_id)
WHERE request IS NOT NULL
GROUP BY question_id, request
"""

STAGED_PREDICT = """
WITH chains AS (
    SELECT question,
           'draft:' || md5(question) AS drafted,
           'check:' || md5(concat_ws(chr(10), question, drafted)) AS checked,
           'polish:' || md5(concat_ws(chr(10), question, drafted, checked)) AS polished
    FROM (SELECT DISTINCT inputs.question FROM golden_set WHERE inputs.question IS NOT NULL)
)
SELECT question, unnest([0, 1, 2, 3]) AS message_no, unnest(['input', 'draft', 'check', 'polish']) AS stage,
       unnest(['user', 'assistant', 'assistant', 'assistant']) AS role,
       unnest([question, drafted, checked, polished]) AS content
FROM chains
"""

SUMMARIZE_CHUNKS = f"""
SELECT id, coalesce(len({tokenize_sql("content")}), 0)::INT AS n_words,
       nullif(array_to_string({tokenize_sql("content")}[1:30], ' '), '') AS summary
FROM doc_chunks
"""

ASK_MODEL_COLUMN = """
SELECT question_id, request, 'You asked: ' || request AS answer, NULL::VARCHAR AS error FROM eval_questions
"""

SQL_MODEL_TOOLS = f"""
SELECT question_id, CASE WHEN len({tokenize_sql("request")}) > 0 THEN md5(request) END AS reply,
       array_to_string(opening, ' ') AS summary, 'fr: ' || array_to_string(list_reverse(opening), ' ') AS translation
FROM (SELECT *, nullif({tokenize_sql("expected_response")}[1:12], []) AS opening FROM eval_questions)
"""
