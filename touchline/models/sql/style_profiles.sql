-- Each team's standardised means per season with at least five complete reports.
WITH means AS (
    SELECT competition_id, season, team_id, count(*) AS games,
        avg(COLUMNS('^(passes|crosses|tackles|interceptions|aerials_won|clearances|take_ons|shots)$'))
    FROM {{team_games}}
    WHERE passes + crosses + tackles + interceptions + aerials_won + clearances + take_ons + shots NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT competition_id, season, team_id, games,
    coalesce(
        (
            COLUMNS(* EXCLUDE (competition_id, season, team_id, games))
            - avg(COLUMNS(* EXCLUDE (competition_id, season, team_id, games))) OVER ()
        ) / nullif(stddev_pop(COLUMNS(* EXCLUDE (competition_id, season, team_id, games))) OVER (), 0),
        0
    )
FROM means
