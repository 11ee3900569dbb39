-- Gameweek caps of a wrong form.
SELECT * FROM {{request_rejects}} WHERE argument = 'max_gameweek'
