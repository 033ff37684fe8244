-- Drive-days reported more than once, with the number of distinct versions.
SELECT serial_number, date, count(*) AS n_rows, count(DISTINCT d) AS n_distinct,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM drive_days d GROUP BY serial_number, date HAVING count(*) >= 2
