-- The addresses that requests and staged games need.
SELECT 'schedule' AS kind, url FROM {{request_grid}}
UNION
SELECT 'match', 'https://stats.example/en/matches/' || id FROM {{loadable_rows}}
