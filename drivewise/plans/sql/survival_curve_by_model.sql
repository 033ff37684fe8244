-- Kaplan-Meier survival per model over days observed.
WITH dr AS (
  SELECT serial_number, min(date) AS start, max(date) AS last,
         min(CASE WHEN failure = 1 THEN date END) AS fd
  FROM drive_days GROUP BY serial_number
),
mdl AS (
  SELECT d.serial_number, min(d.model) AS model
  FROM drive_days d JOIN dr ON d.serial_number = dr.serial_number AND d.date = dr.start
  GROUP BY d.serial_number
),
tt AS (
  SELECT m.model, CASE WHEN dr.fd IS NOT NULL THEN dr.fd - dr.start ELSE dr.last - dr.start END AS t,
         dr.fd IS NOT NULL AS ev
  FROM dr JOIN mdl m USING (serial_number)
),
times AS (
  SELECT model, t, count(*) FILTER (WHERE ev) AS events FROM tt GROUP BY model, t
  HAVING count(*) FILTER (WHERE ev) > 0
),
risk AS (
  SELECT ti.model, ti.t, ti.events,
         (SELECT count(*) FROM tt WHERE tt.model = ti.model AND tt.t >= ti.t) AS at_risk
  FROM times ti
)
SELECT model, t::INTEGER AS t, at_risk, events,
       product(1.0 - events / at_risk) OVER (PARTITION BY model ORDER BY t) AS survival
FROM risk
