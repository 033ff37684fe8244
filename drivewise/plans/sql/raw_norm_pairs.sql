-- smart_ raw columns that have a normalized twin, ordered as text.
WITH c AS (SELECT column_name AS n FROM information_schema.columns WHERE table_name = 'drive_days'),
p AS (
  SELECT r.n AS raw_col, z.n AS normalized_col
  FROM c r JOIN c z ON z.n = substr(r.n, 1, length(r.n) - 4) || '_normalized'
  WHERE r.n LIKE 'smart\_%\_raw' ESCAPE '\'
)
SELECT (row_number() OVER (ORDER BY raw_col))::INTEGER AS position, raw_col, normalized_col FROM p
