-- A profile of each numeric report column per season.
WITH figures AS (
    SELECT
        coalesce((SELECT min(season) FROM games g WHERE g.id = r.game_id), 'unknown') AS season,
        COLUMNS(* EXCLUDE (id, game_id, team_id, location))::DOUBLE
    FROM (SELECT DISTINCT * FROM game_reports) r
), cells AS (
    SELECT season, column_name, CASE WHEN isfinite(figure) THEN figure END AS amount
    FROM figures UNPIVOT INCLUDE NULLS (figure FOR column_name IN (COLUMNS(* EXCLUDE (season))))
)
SELECT
    season, column_name,
    count(*) AS reports,
    count(*) - count(amount) AS missing,
    count(*) FILTER (amount = 0) AS zeros,
    min(amount) AS minimum, max(amount) AS maximum, avg(amount) AS mean, stddev_pop(amount) AS deviation
FROM cells
GROUP BY ALL
