-- Spearman correlation of each raw SMART column with its normalized twin, at drive-day grain.
WITH cols AS (SELECT column_name AS n FROM information_schema.columns WHERE table_name = 'drive_days'),
pairs AS (
  SELECT r.n AS raw_col, z.n AS normalized_col
  FROM cols r JOIN cols z ON z.n = substr(r.n, 1, length(r.n) - 4) || '_normalized'
  WHERE r.n LIKE 'smart\_%\_raw' ESCAPE '\'
),
sm AS MATERIALIZED (SELECT row_number() OVER () AS rid, COLUMNS('^smart_') FROM drive_days),
u AS MATERIALIZED (FROM sm UNPIVOT (v FOR col IN (COLUMNS('^smart_')))),
j AS (
  SELECT p.raw_col, p.normalized_col, x.v AS rv, y.v AS nv
  FROM pairs p JOIN u x ON x.col = p.raw_col JOIN u y ON y.col = p.normalized_col AND y.rid = x.rid
),
rk AS (
  SELECT raw_col, normalized_col,
         rank() OVER (PARTITION BY raw_col ORDER BY rv) + (count(*) OVER (PARTITION BY raw_col, rv) - 1) / 2.0 AS ra,
         rank() OVER (PARTITION BY raw_col ORDER BY nv) + (count(*) OVER (PARTITION BY raw_col, nv) - 1) / 2.0 AS rb
  FROM j
)
SELECT p.raw_col, p.normalized_col, count(rk.ra) AS n,
       CASE WHEN count(rk.ra) < 2 OR var_pop(rk.ra) = 0 OR var_pop(rk.rb) = 0 THEN NULL ELSE corr(rk.ra, rk.rb) END AS rho
FROM pairs p LEFT JOIN rk ON rk.raw_col = p.raw_col
GROUP BY p.raw_col, p.normalized_col
