-- Each run's new games in batches of ten.
WITH placed AS (
    SELECT
        row_id, run_id, id,
        row_number() OVER (PARTITION BY run_id ORDER BY row_id) - 1 AS pos,
        count(*) OVER (PARTITION BY run_id) AS total
    FROM {{new_games}}
)
SELECT
    row_id, run_id, id, pos,
    pos // 10 + 1 AS batch_no,
    ceil(total / 10)::BIGINT AS batch_count,
    min(pos) OVER batch AS batch_start,
    max(pos) OVER batch + 1 AS batch_end
FROM placed
WINDOW batch AS (PARTITION BY run_id, pos // 10)
