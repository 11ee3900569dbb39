-- Each side's previous five games.
SELECT
    game_id, team_id, date, location,
    count(*) OVER recent AS prior_games,
    coalesce(sum(earned) OVER recent, 0)::BIGINT AS points,
    coalesce(sum(goals) OVER recent, 0)::BIGINT AS goals_for,
    coalesce(sum(conceded) OVER recent, 0)::BIGINT AS goals_against,
    avg(xg) FILTER (isfinite(xg)) OVER recent AS avg_xg,
    avg(opponent_xg) FILTER (isfinite(opponent_xg)) OVER recent AS avg_xg_against,
    date - max(date) OVER recent AS rest_days
FROM {{team_games}}
WINDOW recent AS (PARTITION BY team_id ORDER BY date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
