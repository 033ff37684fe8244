-- Per drive of the models with at least 30 failures: its first failure day.
SELECT serial_number, min(date) AS failure_date FROM drive_days
WHERE failure = 1 AND model IN (SELECT model FROM drive_days GROUP BY model HAVING sum(failure) >= 30)
GROUP BY serial_number
