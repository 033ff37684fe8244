-- Every column of all readings.
SELECT * FROM drive_days
