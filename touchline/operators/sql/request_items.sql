-- Every item of every request's arguments, and whether it has the right form.
WITH lists AS (
    SELECT request_id, 'competition_ids' AS argument, coalesce(string_split(competition_ids, ','), [NULL]) AS items
    FROM load_requests
    UNION ALL
    SELECT request_id, 'seasons', coalesce(string_split(seasons, ','), [NULL]) FROM load_requests
    UNION ALL
    SELECT request_id, 'max_gameweek', [max_gameweek] FROM load_requests WHERE max_gameweek IS NOT NULL
), items AS (
    SELECT request_id, argument, generate_subscripts(items, 1) - 1 AS item_no, unnest(items) AS item FROM lists
)
SELECT *, coalesce(CASE argument
    WHEN 'seasons' THEN regexp_full_match(item, '[0-9]{4}-[0-9]{4}')
    ELSE regexp_full_match(item, '[[:space:]]*[+-]?[0-9]{1,18}[[:space:]]*')
END, false) AS good
FROM items
