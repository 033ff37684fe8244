-- Per feature, outcome and day before failure (or before the end of observation): drives, median, p90.
WITH latest AS (
  SELECT serial_number, date, smart_1_raw, smart_5_raw, smart_7_raw, smart_9_raw, smart_187_raw, smart_194_raw, smart_197_raw, smart_198_raw,
         row_number() OVER (PARTITION BY serial_number, date ORDER BY ingest_ts DESC, smart_1_raw DESC NULLS LAST, smart_5_raw DESC NULLS LAST, smart_7_raw DESC NULLS LAST, smart_9_raw DESC NULLS LAST, smart_187_raw DESC NULLS LAST, smart_194_raw DESC NULLS LAST, smart_197_raw DESC NULLS LAST, smart_198_raw DESC NULLS LAST) AS rn
  FROM drive_days
),
per AS (
  SELECT serial_number, max(failure) AS mx, min(CASE WHEN failure = 1 THEN date END) AS fd, max(date) AS last
  FROM drive_days GROUP BY serial_number
),
anchors AS (
  SELECT serial_number,
         CASE WHEN fd IS NOT NULL THEN 'failed' WHEN mx = 0 THEN 'healthy' END AS outcome,
         CASE WHEN fd IS NOT NULL THEN fd WHEN mx = 0 THEN last + 1 END AS anchor
  FROM per
),
near AS (
  SELECT a.outcome, (a.anchor - l.date) AS days_before, l.smart_1_raw, l.smart_5_raw, l.smart_7_raw, l.smart_9_raw, l.smart_187_raw, l.smart_194_raw, l.smart_197_raw, l.smart_198_raw
  FROM latest l JOIN anchors a USING (serial_number)
  WHERE l.rn = 1 AND a.anchor IS NOT NULL AND (a.anchor - l.date) BETWEEN 1 AND 30
),
lg AS (FROM near UNPIVOT (value FOR attribute IN (smart_1_raw, smart_5_raw, smart_7_raw, smart_9_raw, smart_187_raw, smart_194_raw, smart_197_raw, smart_198_raw)))
SELECT attribute, outcome, days_before::INTEGER AS days_before, count(*) AS n,
       quantile_cont(value::DOUBLE, 0.5) AS median, quantile_cont(value::DOUBLE, 0.9) AS p90
FROM lg GROUP BY attribute, outcome, days_before
