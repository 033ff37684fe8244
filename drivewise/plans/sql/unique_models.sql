-- Per model text: distinct drives, rows, and rank by rows.
WITH m AS (
  SELECT model, count(DISTINCT serial_number) AS n_drives, count(*) AS n_rows FROM drive_days GROUP BY model
)
SELECT model, n_drives, n_rows, (row_number() OVER (ORDER BY n_rows DESC, model ASC))::INTEGER AS rank FROM m
