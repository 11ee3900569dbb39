-- The table of each competition and season.
WITH records AS (
    SELECT
        competition_id, season, team_id,
        (SELECT min(name) FROM teams WHERE id = team_id) AS team_name,
        count(*) AS played,
        count(*) FILTER (earned = 3) AS won,
        count(*) FILTER (earned = 1) AS drawn,
        count(*) FILTER (earned = 0) AS lost,
        sum(goals)::BIGINT AS goals_for,
        sum(conceded)::BIGINT AS goals_against,
        sum(earned)::BIGINT AS points
    FROM {{team_games}}
    GROUP BY competition_id, season, team_id
)
SELECT *, rank() OVER (
    PARTITION BY competition_id, season ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
) AS place
FROM records
