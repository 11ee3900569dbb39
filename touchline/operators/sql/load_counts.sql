-- What each run would insert.
WITH fresh AS {{new_games}},
pairs AS (
    SELECT run_id, home_id AS id, home_team AS name FROM fresh
    UNION
    SELECT run_id, away_id, away_team FROM fresh
), unknown_pairs AS (
    SELECT * FROM pairs ANTI JOIN teams USING (id)
)
SELECT
    run_id,
    count(DISTINCT row_id) AS listed,
    (SELECT count(*) FROM fresh WHERE run_id = c.run_id) AS new_games,
    (SELECT count(*) FROM unknown_pairs WHERE run_id = c.run_id) AS new_teams,
    (SELECT count(*) FROM unknown_pairs u WHERE run_id = c.run_id AND (u.id IS NULL OR name IS NULL)) AS null_teams,
    (SELECT ceil(count(*) / 10)::BIGINT FROM fresh WHERE run_id = c.run_id) AS batches
FROM calendar_rows c
GROUP BY run_id
