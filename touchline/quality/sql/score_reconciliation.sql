-- Stored results that the calendar's latest score does not confirm.
WITH bare AS (
    SELECT id, score, replace(regexp_replace(score, '\([0-9]+\)', '', 'g'), ' ', '') AS rest FROM {{last_listed}}
), scores AS (
    SELECT id, score, CASE WHEN regexp_full_match(rest, '[0-9]{1,3}[–-][0-9]{1,3}')
        THEN regexp_extract_all(rest, '[0-9]+')::BIGINT[] END AS pair
    FROM bare
)
SELECT DISTINCT
    game_id, team_id, location, goals, goals_against, score,
    pair[if(location = 'home', 1, 2)] AS score_for,
    pair[if(location = 'home', 2, 1)] AS score_against,
    if(pair IS NULL, 'unreadable', 'mismatch') AS fault
FROM game_reports JOIN scores ON scores.id = game_id
WHERE pair IS NULL OR goals <> score_for OR goals_against <> score_against
