-- The ids of the stored teams.
SELECT DISTINCT id FROM teams
