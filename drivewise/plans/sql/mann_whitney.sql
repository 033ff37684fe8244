-- Per feature: Mann-Whitney U of failed versus healthy drives, rank-biserial effect and group medians.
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
lg AS (FROM (SELECT serial_number, label, smart_1_raw, smart_5_raw, smart_7_raw, smart_9_raw, smart_187_raw, smart_194_raw, smart_197_raw, smart_198_raw FROM snap) UNPIVOT (v FOR f IN (smart_1_raw, smart_5_raw, smart_7_raw, smart_9_raw, smart_187_raw, smart_194_raw, smart_197_raw, smart_198_raw))),
rk AS (
  SELECT f, label, v::DOUBLE AS v,
         rank() OVER (PARTITION BY f ORDER BY v) + (count(*) OVER (PARTITION BY f, v) - 1) / 2.0 AS r
  FROM lg
),
u AS (
  SELECT f, count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 0) AS n0,
         sum(r) FILTER (WHERE label = 1) AS r1,
         median(v) FILTER (WHERE label = 0) AS m0, median(v) FILTER (WHERE label = 1) AS m1
  FROM rk GROUP BY f
),
t AS (
  SELECT f AS attribute, r1 - n1 * (n1 + 1) / 2.0 AS u_stat, n0, n1, m0, m1 FROM u WHERE n1 > 0 AND n0 > 0
)
SELECT attribute, u_stat, round(2 * u_stat / (n1 * n0) - 1, 4) AS effect, n0 AS n_healthy, n1 AS n_failed,
       m0 AS healthy_median, m1 AS failed_median
FROM t
