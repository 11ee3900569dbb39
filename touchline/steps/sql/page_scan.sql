-- The captures at schedule and match addresses.
SELECT 'schedule' AS kind, page_id, url, fetched_at, strlen(html) AS n_bytes
FROM schedule_pages
WHERE regexp_full_match(url, 'https://stats\.example/en/comps/[+-]?[0-9]{1,18}/[^/]+/schedule/')
UNION ALL
SELECT 'match', page_id, url, fetched_at, strlen(html)
FROM match_pages
WHERE regexp_full_match(url, 'https://stats\.example/en/matches/[0-9a-f]+')
