-- For each candidate failure minimum: models that qualify and the share of failures they cover.
WITH s AS (SELECT model, sum(failure) AS failures FROM drive_days GROUP BY model),
t AS (SELECT unnest([5, 10, 15, 20, 30, 50]) AS y, unnest(range(1, 7)) AS position),
total AS (SELECT sum(failure) AS tf FROM drive_days)
SELECT t.position::INTEGER AS position, t.y::BIGINT AS min_failures,
       count(s.model) AS models_kept,
       coalesce(sum(s.failures), 0)::BIGINT AS failures_covered,
       CASE WHEN coalesce(max(total.tf), 0) = 0 THEN 0.0
            ELSE round(100.0 * coalesce(sum(s.failures), 0) / max(total.tf), 1) END AS pct_of_failures
FROM t CROSS JOIN total LEFT JOIN s ON s.failures >= t.y
GROUP BY t.position, t.y
