-- Each pair of team id and name, and whether the store knows it.
SELECT
    team_id, name,
    count(*) AS mentions,
    min(staged_at) AS first_seen,
    max(staged_at) AS last_seen,
    count(*) OVER (PARTITION BY team_id) AS names_for_id,
    CASE
        WHEN EXISTS (SELECT 1 FROM teams t WHERE t.id = m.team_id AND t.name = m.name) THEN 'stored'
        WHEN team_id IN (SELECT id FROM teams) THEN 'other_name'
        ELSE 'unknown_team'
    END AS status
FROM {{team_mentions}} m
GROUP BY team_id, name
