"""DuckDB SQL equivalents of the index queries that do not require an embedding model."""

EMBEDDING_VERDICT = """
CASE WHEN embedding IS NULL THEN 'missing'
     WHEN len(embedding) <> 64 THEN 'wrong_length'
     WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 64 THEN 'not_finite'
     WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero'
     ELSE 'usable' END
"""

VALIDATE_INDEX_VECTORS = f"""
SELECT id, retriever, {EMBEDDING_VERDICT} AS verdict,
       CASE WHEN verdict = 'usable' THEN sqrt(list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x))) END
           AS norm
FROM chunk_index
"""

INDEX_FRESHNESS = """
WITH states AS (
    SELECT coalesce(c.retriever, i.retriever) AS retriever,
           CASE WHEN i.id IS NULL THEN 'missing'
                WHEN c.id IS NULL THEN 'orphaned'
                WHEN c.retriever <> i.retriever OR c.url IS DISTINCT FROM i.url
                     OR c.content IS DISTINCT FROM i.content THEN 'stale'
                ELSE 'current' END AS state
    FROM doc_chunks c FULL JOIN chunk_index i ON c.id = i.id
)
SELECT retriever,
       count(*) FILTER (state = 'current') AS n_current,
       count(*) FILTER (state = 'missing') AS n_missing,
       count(*) FILTER (state = 'stale') AS n_stale,
       count(*) FILTER (state = 'orphaned') AS n_orphaned,
       bool_and(state = 'current') AS ready
FROM states
GROUP BY retriever
"""

APPLY_CHUNK_CHANGES = """
WITH deciding AS (
    SELECT * FROM chunk_changes
    WHERE change_type IN ('insert', 'update_postimage', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY commit_version DESC, change_type = 'update_postimage' DESC, change_type = 'insert' DESC
    ) = 1
)
SELECT id, retriever, url, content, commit_version FROM deciding WHERE change_type <> 'delete'
UNION ALL
SELECT id, retriever, url, content, NULL FROM doc_chunks ANTI JOIN deciding USING (id)
"""
