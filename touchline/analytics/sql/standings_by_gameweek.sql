-- Each table after every gameweek.
WITH sides AS {{team_games}},
weeks AS (SELECT DISTINCT competition_id, season, gameweek FROM sides),
standings AS (
    SELECT
        competition_id, season, w.gameweek, team_id,
        count(*) FILTER (s.gameweek <= w.gameweek) AS played,
        sum(if(s.gameweek <= w.gameweek, earned, 0))::BIGINT AS points,
        sum(if(s.gameweek <= w.gameweek, goals, 0))::BIGINT AS goals_for,
        sum(if(s.gameweek <= w.gameweek, goals - conceded, 0))::BIGINT AS goal_difference
    FROM weeks w JOIN sides s USING (competition_id, season)
    GROUP BY competition_id, season, w.gameweek, team_id
)
SELECT *, rank() OVER (
    PARTITION BY competition_id, season, gameweek ORDER BY points DESC, goal_difference DESC, goals_for DESC
) AS place
FROM standings
