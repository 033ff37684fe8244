-- Per drive with a failure row, over every model text: first failure day, its model text, failure rows.
WITH f AS (SELECT * FROM drive_days WHERE failure = 1),
m AS (SELECT serial_number, min(date) AS failure_date, count(*) AS n_failure_rows FROM f GROUP BY serial_number)
SELECT m.serial_number, m.failure_date, min(f.model) AS model, m.n_failure_rows
FROM m JOIN f ON f.serial_number = m.serial_number AND f.date = m.failure_date
GROUP BY m.serial_number, m.failure_date, m.n_failure_rows
