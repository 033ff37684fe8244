-- Models passing the failure minimum of 30 and the share of failures they cover, as a sentence.
WITH s AS (SELECT model, sum(failure) AS failures FROM drive_days GROUP BY model),
k AS (
  SELECT count(*) AS models_kept, coalesce(sum(failures), 0) AS covered,
         (SELECT sum(failure) FROM drive_days) AS tf
  FROM s WHERE failures >= 30
),
r AS (
  SELECT models_kept, CASE WHEN coalesce(tf, 0) = 0 THEN 0.0 ELSE round(100.0 * covered / tf, 1) END AS pct FROM k
)
SELECT 30::BIGINT AS min_failures, models_kept, pct AS pct_of_failures,
       models_kept::VARCHAR || ' models covering ' || printf('%.1f', pct) || '% of failures' AS statement
FROM r
