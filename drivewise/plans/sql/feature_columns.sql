-- Raw smart_ columns that are not sparse at a 5 % null share, in table order.
WITH sm AS (SELECT COLUMNS('^smart_') FROM drive_days),
u AS (FROM sm UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*)))),
f AS (SELECT col, round(avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0.0 END), 4) AS nf FROM u GROUP BY col),
c AS (SELECT column_name AS n, ordinal_position AS p FROM information_schema.columns WHERE table_name = 'drive_days')
SELECT (row_number() OVER (ORDER BY c.p))::INTEGER AS position, c.n AS "column"
FROM c
WHERE c.n LIKE 'smart\_%\_raw' ESCAPE '\'
  AND c.n NOT IN (SELECT col FROM f WHERE nf > 0.05)
