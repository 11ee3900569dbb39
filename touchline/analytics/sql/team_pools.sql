-- The groups of teams that chains of games link.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.team_id, b.team_id AS other_id FROM game_reports a JOIN game_reports b USING (game_id)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.team_id, l.other_id FROM reached r JOIN links l ON l.team_id = r.other_id
)
SELECT team_id, min(other_id) AS pool_id, count(*) AS pool_size FROM reached GROUP BY team_id
