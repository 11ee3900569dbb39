-- The staged rows whose id is not stored.
SELECT * FROM calendar_rows ANTI JOIN games USING (id)
