"""DuckDB reference SQL for the chunking queries. Text-splitting queries are tested against a plain loop instead."""

from ragloom.queries.text_sql import tokenize_sql

CHUNK_SIZE_AUDIT = f"""
SELECT retriever,
       count(*) AS n_chunks,
       count(*) FILTER (size = 0) AS n_empty,
       count(*) FILTER (size BETWEEN 1 AND 20) AS n_short,
       count(*) FILTER (size BETWEEN 21 AND 500) AS n_fit,
       count(*) FILTER (size > 500) AS n_long,
       sum(size)::BIGINT AS total_tokens,
       max(size)::INT AS max_tokens,
       count(DISTINCT url) AS n_urls
FROM (SELECT *, coalesce(len({tokenize_sql("content")}), 0) AS size FROM doc_chunks)
GROUP BY retriever
"""
