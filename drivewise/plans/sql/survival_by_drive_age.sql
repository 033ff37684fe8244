-- Failure rate and survival per model and year of power-on hours, over the curated drive-days.
WITH valid AS (
  SELECT DISTINCT * FROM drive_days
  WHERE (failure IS NULL OR failure IN (0, 1)) AND coalesce(COLUMNS('_normalized$') BETWEEN 1 AND 253, true)
),
latest AS (SELECT * FROM valid QUALIFY ingest_ts = max(ingest_ts) OVER (PARTITION BY serial_number, date)),
days AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY serial_number, date) = 1),
ends AS (
  SELECT serial_number, arg_min(model, date) AS first_model, min(date) FILTER (failure = 1) AS failed
  FROM days GROUP BY serial_number
),
aged AS (
  SELECT e.first_model AS model, d.failure,
    (SELECT arg_max(p.smart_9_raw, p.date) FROM days p WHERE p.serial_number = d.serial_number AND p.date <= d.date AND p.smart_9_raw >= 0) AS hours
  FROM days d JOIN ends e USING (serial_number) WHERE e.failed IS NULL OR d.date <= e.failed
),
rates AS (
  SELECT model, hours // 8766 AS age_year, count(*) AS drive_days, count(*) FILTER (failure = 1) AS failures,
    365.25 * count(*) FILTER (failure = 1) / count(*) AS failure_rate
  FROM aged WHERE hours IS NOT NULL GROUP BY ALL
)
SELECT r.*, (
  SELECT CASE WHEN count(*) = r.age_year - min(s.age_year) + 1 THEN exp(-sum(s.failure_rate)) END
  FROM rates s WHERE s.model = r.model AND s.age_year <= r.age_year
) AS survival
FROM rates r
