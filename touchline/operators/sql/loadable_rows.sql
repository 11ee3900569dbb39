-- The staged rows with all their values, and ids for a game between two teams.
SELECT *
FROM calendar_rows
WHERE COLUMNS(*) IS NOT NULL AND '' NOT IN (id, home_id, away_id) AND home_id <> away_id
