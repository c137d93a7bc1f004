"""Brute-force DuckDB SQL equivalents of the exact retrieval queries."""

from ragloom.queries.evaluation_sql import RETRIEVALS
from ragloom.queries.indexing_sql import EMBEDDING_VERDICT


def ranked_candidates_sql(join_condition: str = "q.retriever = c.retriever") -> str:
    """Build SQL that joins valid questions ``q`` to valid chunks ``c``, ranked per question and retriever."""
    return f"""
SELECT *, (row_number() OVER (PARTITION BY question_id, retriever ORDER BY round(score, 6) DESC, id))::INT AS rank
FROM (
    SELECT q.question_id, c.id, c.retriever, c.url, c.content,
           list_cosine_similarity(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS score
    FROM (SELECT * FROM eval_questions WHERE {EMBEDDING_VERDICT} = 'usable') q
    JOIN (SELECT * FROM chunk_index WHERE {EMBEDDING_VERDICT} = 'usable') c ON {join_condition}
)
"""


RETRIEVE_TOP_K = f"SELECT question_id, rank, id, content, score FROM ({ranked_candidates_sql()}) WHERE rank <= 5"

NEAREST_CHUNK_IDS = f"SELECT * EXCLUDE (content) FROM ({RETRIEVE_TOP_K})"

MULTI_RETRIEVER_HITS = f"""
SELECT question_id, retriever, rank, id,
       CASE WHEN retriever IN ('api', 'support') THEN url END AS url,
       CASE WHEN retriever IN ('guides', 'support') THEN content END AS content
FROM ({ranked_candidates_sql("list_has_all(['guides', 'api', 'support'], [coalesce(q.retriever, ''), c.retriever])")})
WHERE rank <= CASE retriever WHEN 'guides' THEN 5 WHEN 'api' THEN 3 ELSE 2 END
"""

RETRIEVAL_HIT_RATE = f"""
WITH hits AS (SELECT question_id, url, min(rank) AS rank FROM ({ranked_candidates_sql()}) WHERE rank <= 5 GROUP BY ALL)
SELECT retriever, count(*) AS n_questions, count(rank) AS n_found, count(rank) / count(*) AS hit_rate,
       avg(coalesce(1 / rank, 0)) AS mrr
FROM eval_questions q LEFT JOIN hits ON hits.question_id = q.question_id AND hits.url = q.source_url
WHERE {EMBEDDING_VERDICT} = 'usable' AND retriever IS NOT NULL AND source_url IS NOT NULL
GROUP BY retriever
"""

RETRIEVED_PAGE_USAGE = f"""
WITH returned AS (
    SELECT json_extract_string(result, '$.url') AS url, count(*) AS n_results, count(DISTINCT trace_id) AS n_traces,
           min(place)::INT AS best_position
    FROM (SELECT trace_id, unnest(results) AS result, generate_subscripts(results, 1) AS place FROM ({RETRIEVALS}))
    GROUP BY ALL
)
SELECT url, coalesce(n_chunks, 0) AS n_chunks, coalesce(n_results, 0) AS n_results, coalesce(n_traces, 0) AS n_traces,
       best_position
FROM returned FULL JOIN (SELECT url, count(*) AS n_chunks FROM doc_chunks GROUP BY url) USING (url)
WHERE url IS NOT NULL
"""
