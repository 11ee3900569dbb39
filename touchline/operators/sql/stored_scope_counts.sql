-- The stored games of each requested competition and season.
SELECT
    request_id, competition_id, season,
    count(DISTINCT id) AS stored_games,
    count(DISTINCT id) FILTER (gameweek <= max_gameweek) AS within_cap,
    max(gameweek) AS last_gameweek,
    max(date) AS last_date
FROM {{request_grid}} LEFT JOIN games USING (competition_id, season)
GROUP BY ALL
