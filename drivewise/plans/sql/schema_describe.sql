-- Columns of the raw reading table with their types.
SELECT ordinal_position::INTEGER AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date'
                      WHEN 'TIMESTAMP' THEN 'timestamp' ELSE lower(data_type) END AS column_type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns WHERE table_name = 'drive_days'
