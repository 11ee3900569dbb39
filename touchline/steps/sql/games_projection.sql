-- The staged games as the games table holds them.
SELECT id, competition_id, date, season, gameweek FROM {{first_listed}}
