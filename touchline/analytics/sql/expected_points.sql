-- Real and expected points per team and season.
WITH counts AS (
    SELECT *, unnest(range(100)) AS k
    FROM (SELECT competition_id, season, team_id, game_id, earned, xg, opponent_xg FROM {{team_games}})
    WHERE xg BETWEEN 0 AND 20 AND opponent_xg BETWEEN 0 AND 20
), chances AS (
    SELECT
        *,
        pow(xg, k) * exp(-xg - lgamma(k + 1)) AS scores_k,
        pow(opponent_xg, k) * exp(-opponent_xg - lgamma(k + 1)) AS concedes_k
    FROM counts
), worth AS (
    SELECT *, scores_k * (3 * sum(concedes_k) OVER (PARTITION BY game_id, team_id ORDER BY k) - 2 * concedes_k) AS part
    FROM chances
)
SELECT
    competition_id, season, team_id,
    count(*) FILTER (k = 0) AS games,
    sum(earned) FILTER (k = 0)::BIGINT AS points,
    sum(part) AS expected_points
FROM worth
GROUP BY ALL
