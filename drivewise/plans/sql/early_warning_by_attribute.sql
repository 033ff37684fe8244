-- Failures above each attribute's alarm threshold, which at most 1 % of healthy drives ever exceed.
WITH drives AS (
  SELECT serial_number, min(date) FILTER (failure = 1) AS failed, max(failure) AS worst FROM drive_days GROUP BY serial_number
),
readings AS (
  SELECT * FROM (UNPIVOT (SELECT serial_number, date, COLUMNS('_raw$') FROM drive_days) ON COLUMNS('_raw$') INTO NAME attribute VALUE reading)
  JOIN drives USING (serial_number)
  WHERE attribute IN (SELECT raw_column FROM smart_attributes WHERE higher_is_worse)
),
peaks AS (SELECT attribute, serial_number, max(reading) AS peak FROM readings WHERE failed IS NULL AND worst = 0 GROUP BY ALL),
ranked AS (
  SELECT attribute, peak, count(*) OVER (PARTITION BY attribute) AS n_healthy,
    rank() OVER (PARTITION BY attribute ORDER BY peak DESC) - 1 AS above
  FROM peaks
),
thresholds AS (
  SELECT attribute, min(peak) AS threshold, any_value(n_healthy) AS n_healthy, arg_min(above, peak) AS false_alarms
  FROM ranked WHERE 100 * above <= n_healthy GROUP BY attribute
),
leads AS (
  SELECT attribute, serial_number, any_value(failed) - min(date) FILTER (reading > threshold) AS lead
  FROM readings JOIN thresholds USING (attribute) WHERE date < failed GROUP BY ALL
)
SELECT t.*, count(l.serial_number) AS n_failed, count(l.lead) AS detected, median(l.lead)::DOUBLE AS median_lead_days
FROM thresholds t LEFT JOIN leads l USING (attribute) GROUP BY ALL
