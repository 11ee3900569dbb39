-- The teams table after the unknown teams of new staged games are appended.
WITH pairs AS (
    SELECT unnest([home_id, away_id]) AS id, unnest([home_team, away_team]) AS name
    FROM calendar_rows ANTI JOIN games USING (id)
)
SELECT id, name, false AS inserted FROM teams
UNION ALL
SELECT id, min(name), true FROM pairs ANTI JOIN teams USING (id) WHERE id <> '' AND name IS NOT NULL GROUP BY id
