-- Both sides of each game that has one distinct row and one distinct report per side.
WITH fixtures AS (
    SELECT * FROM (SELECT DISTINCT * FROM games) QUALIFY count(*) OVER (PARTITION BY id) = 1
), reports AS (
    SELECT * FROM (SELECT DISTINCT * FROM game_reports) QUALIFY count(*) OVER (PARTITION BY game_id) = 2
)
SELECT
    f.* EXCLUDE (id),
    own.* EXCLUDE (id, goals_against),
    other.team_id AS opponent_id,
    other.goals AS conceded,
    other.xg AS opponent_xg,
    CASE WHEN own.goals > other.goals THEN 3 WHEN own.goals = other.goals THEN 1 ELSE 0 END AS earned
FROM fixtures f
JOIN reports own ON own.game_id = f.id
JOIN reports other ON other.game_id = f.id AND other.team_id <> own.team_id
WHERE list_sort([own.location, other.location]) = ['away', 'home']
