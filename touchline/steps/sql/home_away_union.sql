-- Both teams of every staged row.
SELECT row_id, home_id AS id, home_team AS name FROM calendar_rows
UNION ALL
SELECT row_id, away_id, away_team FROM calendar_rows
