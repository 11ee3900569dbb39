-- Captures and failed fetches per kind of page and day.
WITH captured AS (
    SELECT 'schedule' AS kind, fetched_at, coalesce(html, '') AS body FROM schedule_pages
    UNION ALL
    SELECT 'match', fetched_at, coalesce(html, '') FROM match_pages
)
SELECT
    kind, fetched_at::DATE AS fetch_date,
    count(*) AS captures,
    count(*) FILTER (body = '') AS "empty",
    count(*) FILTER (body <> '' AND NOT contains(lower(body), '</html>')) AS cut_off,
    count(*) FILTER (contains(lower(body), '</html>') AND NOT contains(lower(body), '<table')) AS without_table,
    sum(strlen(body))::BIGINT AS n_bytes
FROM captured
GROUP BY ALL
