-- The reports that get an estimate of xg, and what each is used for.
SELECT
    id,
    CASE
        WHEN isfinite(xg) IS NOT TRUE THEN 'missing'
        WHEN right(game_id, 1) IN ('0', '1', '2') THEN 'test'
        ELSE 'train'
    END AS role,
    xg
FROM (SELECT DISTINCT * FROM game_reports)
QUALIFY count(*) OVER (PARTITION BY id) = 1
