-- Valid rows only, the latest delivery per drive and day; keys whose latest deliveries differ are left out.
WITH valid AS (
  SELECT DISTINCT * FROM drive_days
  WHERE (failure IS NULL OR failure IN (0, 1))
    AND coalesce(COLUMNS('_normalized$') BETWEEN 1 AND 253, true)
),
top AS (
  SELECT *, max(ingest_ts) OVER (PARTITION BY serial_number, date) AS top_ts FROM valid
),
latest AS (SELECT * EXCLUDE (top_ts) FROM top WHERE ingest_ts = top_ts),
single AS (SELECT serial_number, date FROM latest GROUP BY serial_number, date HAVING count(*) = 1)
SELECT l.* FROM latest l JOIN single s USING (serial_number, date)
