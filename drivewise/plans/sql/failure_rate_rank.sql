-- Models ranked by failure rate, null rates last.
WITH s AS (
  SELECT model, count(*) AS drive_days, sum(failure)::BIGINT AS failures,
         round(100.0 * sum(failure) / count(*), 4) AS failure_rate_pct
  FROM drive_days GROUP BY model
)
SELECT (row_number() OVER (ORDER BY failure_rate_pct DESC NULLS LAST, model ASC))::INTEGER AS rank,
       model, drive_days, failures, failure_rate_pct
FROM s
