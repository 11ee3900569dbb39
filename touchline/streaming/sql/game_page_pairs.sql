-- Staged rows with the captures of their game made within a week.
SELECT DISTINCT row_id, page_id, id AS game_id, date_sub('second', staged_at, fetched_at) AS wait_seconds
FROM calendar_rows JOIN match_pages ON url = 'https://stats.example/en/matches/' || id
WHERE id <> '' AND fetched_at BETWEEN staged_at - INTERVAL 7 DAY AND staged_at + INTERVAL 7 DAY
