-- Share of missing values in each smart_ column, ranked.
WITH sm AS (SELECT COLUMNS('^smart_') FROM drive_days),
u AS (FROM sm UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*)))),
f AS (SELECT col, round(avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0.0 END), 4) AS nf FROM u GROUP BY col)
SELECT col AS "column", nf AS null_fraction,
       (row_number() OVER (ORDER BY nf DESC, col ASC))::INTEGER AS rank
FROM f
