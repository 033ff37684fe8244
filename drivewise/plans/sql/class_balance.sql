-- Healthy and failed drives in the snapshot, counted and as shares.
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
)
SELECT label, count(*) AS n, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct FROM snap GROUP BY label
