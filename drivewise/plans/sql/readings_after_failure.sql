-- Drives that kept reporting after their first failure day.
WITH f AS (SELECT serial_number, min(date) AS ff FROM drive_days WHERE failure = 1 GROUP BY serial_number)
SELECT d.serial_number, f.ff AS first_failure, count(*) FILTER (WHERE d.date > f.ff) AS n_after,
       max(d.date) AS last_date, count(*) FILTER (WHERE d.date > f.ff AND d.failure = 1) AS failures_after
FROM drive_days d JOIN f USING (serial_number)
GROUP BY d.serial_number, f.ff HAVING count(*) FILTER (WHERE d.date > f.ff) > 0
