-- Per model text and raw SMART column: rows and share of nulls.
WITH sm AS (SELECT model, COLUMNS('^smart_.*_raw$') FROM drive_days),
u AS (FROM sm UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^smart_'))))
SELECT model, col AS "column", count(*) AS n_rows,
       round(avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0.0 END), 4) AS null_fraction
FROM u GROUP BY model, col
