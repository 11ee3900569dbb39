-- The teams that a staged load appends.
SELECT id, name FROM {{sync_teams}} WHERE inserted
