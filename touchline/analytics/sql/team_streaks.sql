-- Each team's longest and current runs.
WITH judged AS (
    SELECT
        team_id, date, nth,
        unnest(['winning', 'unbeaten', 'losing']) AS kind,
        unnest([earned = 3, earned > 0, earned = 0]) AS fits
    FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY date, game_id) AS nth FROM {{team_games}})
), runs AS (
    SELECT *, nth - coalesce(max(nth) FILTER (NOT fits) OVER (PARTITION BY team_id, kind ORDER BY nth), 0) AS so_far
    FROM judged
)
SELECT
    r.team_id, r.kind,
    max(so_far) AS longest,
    first(opener.date ORDER BY so_far DESC, r.nth) FILTER (r.fits) AS first_date,
    first(r.date ORDER BY so_far DESC, r.nth) FILTER (r.fits) AS last_date,
    arg_max(so_far, r.nth) AS ongoing
FROM runs r
LEFT JOIN judged opener ON opener.team_id = r.team_id AND opener.kind = r.kind AND opener.nth = r.nth - so_far + 1
GROUP BY r.team_id, r.kind
