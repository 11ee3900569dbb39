-- How many of each season's listed games are stored, and complete.
WITH judged AS (
    SELECT
        *,
        id IN (SELECT id FROM games) AS is_stored,
        EXISTS (SELECT 1 FROM game_reports WHERE game_id = c.id AND team_id = c.home_id)
        AND EXISTS (SELECT 1 FROM game_reports WHERE game_id = c.id AND team_id = c.away_id) AS is_reported
    FROM {{first_listed}} c
)
SELECT
    competition_id, season,
    count(*) AS listed,
    count(*) FILTER (is_stored) AS stored,
    count(*) FILTER (is_stored AND is_reported) AS complete,
    complete / listed AS complete_share,
    min(gameweek) FILTER (NOT (is_stored AND is_reported)) AS first_open_gameweek
FROM judged
GROUP BY competition_id, season
