-- Per day and model text: drives reporting, rows, failures and rate.
SELECT date, model, count(DISTINCT serial_number) AS n_drives, count(*) AS n_rows,
       coalesce(sum(failure), 0)::BIGINT AS failures,
       round(100.0 * coalesce(sum(failure), 0) / count(*), 4) AS failure_rate_pct
FROM drive_days GROUP BY date, model
