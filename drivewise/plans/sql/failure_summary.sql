-- Per model text: drive-days, failures and failure rate in percent of drive-days.
SELECT model, count(*) AS drive_days, sum(failure)::BIGINT AS failures,
       round(100.0 * sum(failure) / count(*), 4) AS failure_rate_pct
FROM drive_days GROUP BY model
