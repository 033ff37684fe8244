-- Drives reported under more than one model text.
SELECT serial_number, count(DISTINCT model) AS n_models, list_sort(list(DISTINCT model)) AS models, count(*) AS n_rows
FROM drive_days GROUP BY serial_number HAVING count(DISTINCT model) >= 2
