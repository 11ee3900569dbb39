-- Each team's periods under one name.
WITH renamings AS (
    SELECT * FROM (SELECT team_id, staged_at, min(name) AS name FROM {{team_mentions}} GROUP BY ALL)
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY team_id ORDER BY staged_at)
)
SELECT
    team_id, row_number() OVER history AS version_no, name,
    staged_at AS valid_from, lead(staged_at) OVER history AS valid_to
FROM renamings
WINDOW history AS (PARTITION BY team_id ORDER BY staged_at)
