-- The correlation of each pair of numeric report columns.
WITH figures AS MATERIALIZED (
    SELECT row_number() OVER () AS report_no, COLUMNS(* EXCLUDE (id, game_id, team_id, location))::DOUBLE
    FROM (SELECT DISTINCT * FROM game_reports)
    UNION ALL BY NAME
    SELECT 0 AS report_no
), cells AS (
    SELECT report_no, stat, CASE WHEN isfinite(figure) THEN figure END AS amount
    FROM figures UNPIVOT INCLUDE NULLS (figure FOR stat IN (COLUMNS(* EXCLUDE (report_no))))
)
SELECT
    a.stat AS stat_a, b.stat AS stat_b,
    count(a.amount + b.amount) AS reports,
    CASE WHEN regr_sxx(a.amount, b.amount) > 0 AND regr_syy(a.amount, b.amount) > 0
        THEN corr(a.amount, b.amount) END AS correlation
FROM cells a JOIN cells b ON a.report_no = b.report_no AND a.stat < b.stat
GROUP BY ALL
