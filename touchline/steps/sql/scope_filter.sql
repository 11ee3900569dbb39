-- The stored games that some valid request covers.
SELECT * FROM games SEMI JOIN {{request_grid}} USING (competition_id, season)
