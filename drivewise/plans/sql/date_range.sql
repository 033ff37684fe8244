-- First and last reading day and the number of distinct days with readings.
SELECT min(date) AS min_date, max(date) AS max_date, count(DISTINCT date) AS n_days FROM drive_days
