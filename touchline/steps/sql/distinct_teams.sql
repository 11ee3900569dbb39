-- The distinct pairs of team id and name among the staged rows.
SELECT DISTINCT id, name FROM {{home_away_union}}
