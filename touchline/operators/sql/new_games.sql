-- The staged rows that are not stored within their run's competitions and seasons.
WITH scopes AS (
    SELECT run_id, list(DISTINCT competition_id) AS competitions, list(DISTINCT season) AS seasons
    FROM calendar_rows GROUP BY run_id
)
SELECT DISTINCT c.* EXCLUDE (staged_at)
FROM calendar_rows c JOIN scopes s USING (run_id)
WHERE NOT EXISTS (
    SELECT 1 FROM games g
    WHERE g.id = c.id AND list_contains(s.competitions, g.competition_id) AND list_contains(s.seasons, g.season)
)
