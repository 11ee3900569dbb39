-- The days from a game to the first run that lists it.
WITH lags AS (
    SELECT competition_id, staged_at::DATE - date AS days
    FROM {{loadable_rows}}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY staged_at, row_id) = 1
)
SELECT
    competition_id,
    count(*) AS games,
    count(*) FILTER (days > 7) AS late_games,
    avg(days) AS mean_lag,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag,
    list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_lag,
    max(days) AS max_lag
FROM lags
GROUP BY competition_id
