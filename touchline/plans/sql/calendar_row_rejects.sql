-- The faults of the staged rows.
WITH cells AS (
    SELECT
        row_id, run_id, home_id,
        unnest(['gameweek', 'date', 'home_team', 'score', 'away_team', 'id', 'home_id', 'away_id']) AS column_name,
        unnest([gameweek::TEXT, date::TEXT, home_team, score, away_team, id, home_id, away_id]) AS cell
    FROM (SELECT DISTINCT * FROM calendar_rows)
)
SELECT row_id, run_id, column_name, CASE
    WHEN cell IS NULL THEN 'null_value'
    WHEN cell = '' AND column_name LIKE '%id' THEN 'empty_id'
    WHEN column_name = 'away_id' AND cell = home_id THEN 'same_team'
END AS fault
FROM cells
WHERE fault IS NOT NULL
