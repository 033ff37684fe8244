-- Feature correlation heatmap cells at two decimals.
WITH scope AS (
  SELECT * FROM drive_days
  WHERE model IN (SELECT model FROM drive_days GROUP BY model HAVING sum(failure) >= 30)
),
flags AS (
  SELECT serial_number, max(failure) AS mx, min(CASE WHEN failure = 1 THEN date END) AS fd
  FROM scope GROUP BY serial_number
),
cand AS (
  SELECT s.*, f.fd, CASE WHEN f.fd IS NULL THEN 0 ELSE 1 END AS label
  FROM scope s JOIN flags f USING (serial_number)
  WHERE (f.mx = 0) OR (f.fd IS NOT NULL AND s.date < f.fd)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY serial_number
    ORDER BY date DESC, ingest_ts DESC, smart_1_raw DESC NULLS LAST, smart_5_raw DESC NULLS LAST,
             smart_7_raw DESC NULLS LAST, smart_9_raw DESC NULLS LAST, smart_187_raw DESC NULLS LAST,
             smart_194_raw DESC NULLS LAST, smart_197_raw DESC NULLS LAST, smart_198_raw DESC NULLS LAST,
             model DESC) AS rn
  FROM cand
),
snap AS (
  SELECT serial_number, model, date AS snapshot_date, fd AS failure_date, smart_1_raw, smart_5_raw, smart_7_raw,
         smart_9_raw, smart_187_raw, smart_194_raw, smart_197_raw, smart_198_raw, label::INTEGER AS label
  FROM ranked WHERE rn = 1
),
feats AS (SELECT * FROM (VALUES (1, 'smart_1_raw'), (2, 'smart_5_raw'), (3, 'smart_7_raw'), (4, 'smart_9_raw'), (5, 'smart_187_raw'), (6, 'smart_194_raw'), (7, 'smart_197_raw'), (8, 'smart_198_raw')) t(pos, f)),
lg AS (FROM (SELECT serial_number, smart_1_raw, smart_5_raw, smart_7_raw, smart_9_raw, smart_187_raw, smart_194_raw, smart_197_raw, smart_198_raw FROM snap) UNPIVOT (v FOR f IN (smart_1_raw, smart_5_raw, smart_7_raw, smart_9_raw, smart_187_raw, smart_194_raw, smart_197_raw, smart_198_raw))),
pr AS (
  SELECT x.f AS a, y.f AS b, x.v::DOUBLE AS va, y.v::DOUBLE AS vb
  FROM lg x JOIN lg y ON x.serial_number = y.serial_number
),
rk AS (
  SELECT a, b,
         rank() OVER (PARTITION BY a, b ORDER BY va) + (count(*) OVER (PARTITION BY a, b, va) - 1) / 2.0 AS ra,
         rank() OVER (PARTITION BY a, b ORDER BY vb) + (count(*) OVER (PARTITION BY a, b, vb) - 1) / 2.0 AS rb
  FROM pr
),
agg AS (
  SELECT a, b, count(*) AS n,
         CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS rho
  FROM rk GROUP BY a, b
),
cells AS (
  SELECT fa.pos AS pa, fb.pos AS pb, fa.f AS a, fb.f AS b, coalesce(agg.n, 0) AS n, agg.rho
  FROM feats fa CROSS JOIN feats fb LEFT JOIN agg ON agg.a = fa.f AND agg.b = fb.f
)
SELECT a, b, round(rho, 2) AS value FROM cells
