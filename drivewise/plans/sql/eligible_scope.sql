-- Raw rows of the models with at least 30 failures.
SELECT * FROM drive_days
WHERE model IN (SELECT model FROM drive_days GROUP BY model HAVING sum(failure) >= 30)
