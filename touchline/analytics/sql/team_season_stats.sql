-- Each team's means and ratios per season and location.
SELECT
    competition_id, season, team_id, coalesce(location, 'all') AS location,
    count(*) AS games,
    avg(goals) AS avg_goals,
    avg(xg) FILTER (isfinite(xg)) AS avg_xg,
    avg(opponent_xg) FILTER (isfinite(opponent_xg)) AS avg_xg_against,
    avg(shots) AS avg_shots,
    avg(possession) FILTER (isfinite(possession)) AS avg_possession,
    sum(passes_completed) FILTER (passes NOT NULL)
        / nullif(sum(passes) FILTER (passes_completed NOT NULL), 0) AS pass_accuracy,
    sum(shots_on_target) FILTER (shots NOT NULL)
        / nullif(sum(shots) FILTER (shots_on_target NOT NULL), 0) AS shot_accuracy,
    sum(gk_saves) FILTER (shots_on_target_against NOT NULL)
        / nullif(sum(shots_on_target_against) FILTER (gk_saves NOT NULL), 0) AS save_rate
FROM {{team_games}}
GROUP BY competition_id, season, team_id, ROLLUP (location)
