-- Per model text: failures per 100 drive-years with Byar's 95 % Poisson interval.
WITH a AS (
  SELECT model, count(*) AS drive_days, coalesce(sum(failure), 0)::BIGINT AS failures
  FROM drive_days GROUP BY model
),
b AS (
  SELECT *, drive_days / 365.0 AS drive_years, failures::DOUBLE AS k, failures + 1.0 AS k1 FROM a
)
SELECT model, drive_days, drive_years, failures,
       round(100.0 * k / drive_years, 4) AS afr_pct,
       round(100.0 * greatest(CASE WHEN k > 0 THEN k * pow(1 - 1 / (9 * k) - 1.959963984540054 / (3 * sqrt(k)), 3) ELSE 0.0 END, 0.0) / drive_years, 4) AS afr_low_pct,
       round(100.0 * k1 * pow(1 - 1 / (9 * k1) + 1.959963984540054 / (3 * sqrt(k1)), 3) / drive_years, 4) AS afr_high_pct
FROM b
