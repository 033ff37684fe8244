-- Per drive: observed span, reporting days, failure outcome and model texts.
SELECT serial_number, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_days,
       max(failure) AS ever_failed, min(CASE WHEN failure = 1 THEN date END) AS first_failure,
       count(DISTINCT model) AS n_models
FROM drive_days GROUP BY serial_number
