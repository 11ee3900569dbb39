-- One row per played game.
SELECT
    game_id AS id, competition_id, date, season, gameweek,
    team_id AS home_id, (SELECT min(name) FROM teams t WHERE t.id = team_id) AS home_team,
    opponent_id AS away_id, (SELECT min(name) FROM teams t WHERE t.id = opponent_id) AS away_team,
    goals AS home_goals, conceded AS away_goals, xg AS home_xg, opponent_xg AS away_xg,
    CASE earned WHEN 3 THEN 'H' WHEN 1 THEN 'D' ELSE 'A' END AS result
FROM {{team_games}}
WHERE location = 'home'
