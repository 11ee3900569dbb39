-- The latest version of each staged game, and when it was first staged.
SELECT * EXCLUDE (run_id, staged_at), min(staged_at) OVER (PARTITION BY id) AS first_staged_at
FROM {{loadable_rows}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
