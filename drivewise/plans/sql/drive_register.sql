-- One row per drive: the catalog model most of its rows name, last day, first failure day and status.
WITH c AS (SELECT model AS cm, lower(regexp_replace(trim(model), '[\s\-]+', ' ', 'g')) AS k FROM drive_models),
u AS (SELECT k, min(cm) AS cm FROM c GROUP BY k HAVING count(*) = 1),
r AS (
  SELECT d.serial_number, d.date, d.failure, coalesce(m.model, u.cm) AS cm
  FROM drive_days d LEFT JOIN drive_models m ON m.model = d.model
  LEFT JOIN u ON u.k = lower(regexp_replace(trim(d.model), '[\s\-]+', ' ', 'g'))
),
v AS (
  SELECT serial_number, cm, row_number() OVER (PARTITION BY serial_number ORDER BY count(*) DESC, cm) AS place
  FROM r WHERE cm IS NOT NULL GROUP BY serial_number, cm
),
s AS (SELECT serial_number, max(date) AS last_date, min(date) FILTER (WHERE failure = 1) AS failure_date FROM r GROUP BY serial_number)
SELECT s.serial_number, m.model, m.vendor, m.capacity_bytes, m.interface, s.last_date, s.failure_date,
       CASE WHEN s.failure_date IS NOT NULL THEN 'failed'
            WHEN s.last_date >= (SELECT max(date) FROM drive_days) - 6 THEN 'active' ELSE 'silent' END AS status
FROM s LEFT JOIN v ON v.serial_number = s.serial_number AND v.place = 1 LEFT JOIN drive_models m ON m.model = v.cm
