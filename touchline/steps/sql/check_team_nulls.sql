-- The unknown teams of new staged games that cannot be stored.
WITH pairs AS (
    SELECT DISTINCT unnest([home_id, away_id]) AS id, unnest([home_team, away_team]) AS name FROM {{new_rows_by_id}}
)
SELECT *, CASE WHEN id IS NULL THEN 'null_id' WHEN id = '' THEN 'empty_id' WHEN name IS NULL THEN 'null_name' END AS fault
FROM pairs ANTI JOIN teams USING (id)
WHERE fault IS NOT NULL
