-- Model texts with no exact catalog entry, and the unique catalog model they normalize to.
WITH u AS (
  SELECT model, count(*) AS n_rows, count(DISTINCT serial_number) AS n_drives
  FROM drive_days WHERE model NOT IN (SELECT model FROM drive_models) GROUP BY model
),
c AS (SELECT model AS cm, lower(regexp_replace(trim(model), '[\s\-]+', ' ', 'g')) AS k FROM drive_models),
j AS (
  SELECT u.model, u.n_rows, u.n_drives, count(c.cm) AS n_match, min(c.cm) AS cm
  FROM u LEFT JOIN c ON c.k = lower(regexp_replace(trim(u.model), '[\s\-]+', ' ', 'g'))
  GROUP BY u.model, u.n_rows, u.n_drives
)
SELECT model, n_rows, n_drives, CASE WHEN n_match = 1 THEN cm END AS catalog_match FROM j
