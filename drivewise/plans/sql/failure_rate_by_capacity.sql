-- Drive-days, drives, failures and failure rate per nominal capacity and interface through the exact catalog match.
SELECT m.capacity_bytes, m.interface, count(*) AS drive_days, count(DISTINCT d.serial_number) AS n_drives,
       coalesce(sum(d.failure), 0)::BIGINT AS failures,
       round(100.0 * coalesce(sum(d.failure), 0) / count(*), 4) AS failure_rate_pct
FROM drive_days d LEFT JOIN drive_models m ON d.model = m.model
GROUP BY m.capacity_bytes, m.interface
