-- One-row health check of the raw readings.
SELECT count(*) AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'drive_days')::INTEGER AS n_columns,
       min(date) AS min_date, max(date) AS max_date, count(DISTINCT date) AS n_days,
       count(DISTINCT model) AS n_models, count(DISTINCT serial_number) AS n_drives,
       coalesce(sum(failure), 0)::BIGINT AS total_failures
FROM drive_days
