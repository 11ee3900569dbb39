-- The rules that stored reports break.
WITH reports AS (
    SELECT * REPLACE (
        nullif(xg, 'NaN'::DOUBLE) AS xg,
        nullif(npxg, 'NaN'::DOUBLE) AS npxg,
        nullif(possession, 'NaN'::DOUBLE) AS possession
    )
    FROM game_reports
), facing AS (
    SELECT a.id, a.goals_against, b.goals, a.possession + b.possession AS together
    FROM reports a JOIN reports b ON a.game_id = b.game_id AND a.location <> b.location
)
SELECT id, 'shots_on_target' AS rule FROM reports WHERE shots_on_target > shots
UNION SELECT id, 'passes_completed' FROM reports WHERE passes_completed > passes
UNION SELECT id, 'pens_scored' FROM reports WHERE pens_scored > pens_att
UNION SELECT id, 'tackles_won' FROM reports WHERE tackles_won > tackles
UNION SELECT id, 'take_ons_won' FROM reports WHERE take_ons_won > take_ons
UNION SELECT id, 'npxg' FROM reports WHERE npxg > xg
UNION SELECT id, 'possession_range' FROM reports WHERE possession < 0 OR possession > 1
UNION SELECT id, 'goals_mirror' FROM facing WHERE goals_against <> goals
UNION SELECT id, 'possession_sum' FROM facing WHERE abs(together - 1) > 1e-6 AND NOT isnan(together)
