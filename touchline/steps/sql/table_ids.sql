-- The tables that loads look for at each address.
SELECT url, table_id FROM {{request_grid}}
UNION
SELECT url, replace(unnest([
    'stats_?_summary', 'stats_?_passing', 'stats_?_passing_types', 'stats_?_defense', 'stats_?_possession',
    'stats_?_misc', 'keeper_stats_?'
]), '?', team_id)
FROM (
    SELECT 'https://stats.example/en/matches/' || id AS url, unnest([home_id, away_id]) AS team_id
    FROM {{first_listed}}
)
