-- The record of each pair of teams that have met.
SELECT
    team_id AS team_a, opponent_id AS team_b,
    count(*) AS games,
    count(*) FILTER (earned = 3) AS wins_a,
    count(*) FILTER (earned = 1) AS draws,
    count(*) FILTER (earned = 0) AS wins_b,
    sum(goals)::BIGINT AS goals_a,
    sum(conceded)::BIGINT AS goals_b,
    last(game_id ORDER BY date, game_id) AS last_game_id,
    max(date) AS last_date,
    last(CASE earned WHEN 3 THEN team_id WHEN 0 THEN opponent_id END ORDER BY date, game_id) AS last_winner
FROM {{team_games}}
WHERE team_id < opponent_id
GROUP BY team_id, opponent_id
