"""DuckDB reference SQL for the crawling queries. HTML and XML queries are tested against a parser instead."""

FETCH_PAGES = """
WITH tries AS (
    SELECT url, attempt, status, body
    FROM (SELECT DISTINCT url, unnest([1, 2, 3, 4]) AS attempt FROM web_responses)
    LEFT JOIN web_responses USING (url, attempt)
    WHERE status <> 429 OR attempt = 4
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY attempt) = 1
)
SELECT url, attempt AS attempts, status,
       CASE WHEN status = 200 THEN 'ok' WHEN coalesce(status, 429) = 429 THEN 'retries_spent' ELSE 'http_error' END
           AS outcome,
       CASE WHEN status = 200 THEN octet_length(body) END AS n_bytes,
       CASE WHEN status = 200 THEN sha256(body) END AS sha256
FROM tries
"""
