-- Each team's season totals by its own reports.
WITH seasons AS (
    SELECT id AS game_id, competition_id, season
    FROM games
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY competition_id, season) = 1
), sides AS (
    SELECT DISTINCT game_id, team_id, goals, goals_against AS conceded FROM game_reports
)
SELECT
    competition_id, season, team_id,
    count(*) AS played,
    count(*) FILTER (goals > conceded) AS won,
    count(*) FILTER (goals = conceded) AS drawn,
    count(*) FILTER (goals < conceded) AS lost,
    sum(goals)::BIGINT AS goals_for,
    sum(conceded)::BIGINT AS goals_against,
    3 * won + drawn AS points
FROM sides JOIN seasons USING (game_id)
GROUP BY competition_id, season, team_id
