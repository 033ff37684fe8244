-- Number of raw drive-day rows.
SELECT count(*) AS n FROM drive_days
