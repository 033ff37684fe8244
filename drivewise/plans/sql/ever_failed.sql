-- Per drive of the models with at least 30 failures: its greatest failure value.
SELECT serial_number, max(failure) AS ever_failed FROM drive_days
WHERE model IN (SELECT model FROM drive_days GROUP BY model HAVING sum(failure) >= 30)
GROUP BY serial_number
