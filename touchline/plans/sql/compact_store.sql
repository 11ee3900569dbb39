-- What compaction does to each table's rows.
WITH sizes(table_name, rows_before, distinct_rows, rows_after) AS (
    SELECT
        'teams',
        (SELECT count(*) FROM teams),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM teams)),
        (SELECT count(DISTINCT id) FROM teams)
    UNION ALL
    SELECT 'games', (SELECT count(*) FROM games), coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n = 1)
    FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM games) GROUP BY id)
    UNION ALL
    SELECT 'game_reports', (SELECT count(*) FROM game_reports), coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n = 1)
    FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM game_reports) GROUP BY id)
)
SELECT
    table_name, rows_before,
    rows_before - distinct_rows AS repeats_dropped,
    distinct_rows - rows_after AS rows_set_aside,
    rows_after
FROM sizes
