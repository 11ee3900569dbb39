-- The games table with each staged game's latest values merged in.
WITH latest AS (SELECT id, competition_id, date, season, gameweek FROM {{last_listed}})
SELECT *, CASE
    WHEN id NOT IN (SELECT id FROM games) THEN 'inserted'
    WHEN id IN (SELECT id FROM (SELECT * FROM games EXCEPT SELECT * FROM latest)) THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM latest
UNION ALL
SELECT DISTINCT *, 'kept' FROM games ANTI JOIN latest USING (id)
