-- Shares of results and mean goals at three grains.
SELECT
    CASE grouping(competition_id, season) WHEN 0 THEN 'season' WHEN 1 THEN 'competition' ELSE 'all' END AS grain,
    coalesce(competition_id, -1) AS competition_id,
    coalesce(season, 'all') AS season,
    count(*) AS games,
    avg((earned = 3)::INT) AS home_win_share,
    avg((earned = 1)::INT) AS draw_share,
    avg((earned = 0)::INT) AS away_win_share,
    avg(goals) AS avg_home_goals,
    avg(conceded) AS avg_away_goals
FROM {{team_games}}
WHERE location = 'home'
GROUP BY ROLLUP (competition_id, season)
HAVING count(*) > 0
