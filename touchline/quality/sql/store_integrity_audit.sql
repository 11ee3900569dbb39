-- Repeated keys and dangling ids in the store.
WITH ids AS (
    SELECT 'games' AS table_name, id, count(*) AS row_count, count(DISTINCT t) AS variants FROM games t GROUP BY id
    UNION ALL
    SELECT 'teams', id, count(*), count(DISTINCT t) FROM teams t GROUP BY id
    UNION ALL
    SELECT 'game_reports', id, count(*), count(DISTINCT t) FROM game_reports t GROUP BY id
), faults(table_name, id, fault) AS (
    SELECT table_name, id, 'repeated_row' FROM ids WHERE row_count > variants
    UNION
    SELECT table_name, id, 'conflicting_rows' FROM ids WHERE variants > 1
    UNION
    SELECT 'games', id, 'no_reports' FROM games WHERE id NOT IN (SELECT game_id FROM game_reports)
    UNION
    SELECT 'games', game_id, 'bad_sides'
    FROM (SELECT DISTINCT game_id, team_id, location FROM game_reports)
    GROUP BY game_id
    HAVING list(location ORDER BY location) <> ['away', 'home'] OR count(DISTINCT team_id) <> 2
    UNION
    SELECT 'game_reports', id, 'unknown_game' FROM game_reports WHERE game_id NOT IN (SELECT id FROM games)
    UNION
    SELECT 'game_reports', id, 'unknown_team' FROM game_reports WHERE team_id NOT IN (SELECT id FROM teams)
    UNION
    SELECT 'teams', id, 'empty_id' FROM teams WHERE id = ''
)
SELECT table_name, id, fault, row_count FROM faults JOIN ids USING (table_name, id)
