-- What the two page tables hold of each address.
WITH pages AS (
    SELECT 'schedule' AS kind, * FROM schedule_pages
    UNION ALL
    SELECT 'match', * FROM match_pages
)
SELECT kind, url, count(*) AS captures, count(DISTINCT html) AS distinct_bodies,
       sum(coalesce(strlen(html), 0))::BIGINT AS n_bytes, max(page_id) AS last_page_id,
       arg_max(fetched_at, page_id) AS last_fetched_at, arg_max_null(sha256(html), page_id) AS last_sha256
FROM pages
GROUP BY kind, url
