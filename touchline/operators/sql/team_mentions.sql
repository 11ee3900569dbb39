-- Both teams of every staged row, where id and name are given.
SELECT * FROM (
    SELECT staged_at, unnest([home_id, away_id]) AS team_id, unnest([home_team, away_team]) AS name
    FROM (SELECT DISTINCT * FROM calendar_rows)
)
WHERE team_id <> '' AND name IS NOT NULL
