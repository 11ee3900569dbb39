-- Each valid request's pairs of competition and season.
WITH items AS (
    SELECT *, try_cast(regexp_extract(item, '[+-]?[0-9]+') AS BIGINT) AS number
    FROM {{request_items}}
    QUALIFY bool_and(good) OVER (PARTITION BY request_id)
)
SELECT
    c.request_id,
    row_number() OVER (PARTITION BY c.request_id ORDER BY c.item_no, s.item_no) - 1 AS pair_no,
    c.number AS competition_id,
    s.item AS season,
    coalesce(cap.number, 100) AS max_gameweek,
    'https://stats.example/en/comps/' || c.number || '/' || s.item || '/schedule/' AS url,
    'sched_' || s.item || '_' || c.number || '_1' AS table_id
FROM items c
JOIN items s ON s.request_id = c.request_id AND s.argument = 'seasons'
LEFT JOIN items cap ON cap.request_id = c.request_id AND cap.argument = 'max_gameweek'
WHERE c.argument = 'competition_ids'
