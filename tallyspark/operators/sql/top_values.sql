-- The five most frequent non-blank values of each text column.
WITH cells AS (
  SELECT 'journey_id' AS column_name, CAST(journey_id AS VARCHAR) AS value FROM journeys
  UNION ALL SELECT 'user_id', CAST(user_id AS VARCHAR) FROM journeys
  UNION ALL SELECT 'journey_name', journey_name FROM journeys
  UNION ALL SELECT 'status', status FROM journeys
  UNION ALL SELECT 'step_count', CAST(step_count AS VARCHAR) FROM journeys),
c AS (
  SELECT column_name, value,
         value IS NULL OR regexp_full_match(value, '\s*') AS blank,
         CASE WHEN regexp_full_match(value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN CAST(trim(value) AS DOUBLE) END AS number
  FROM cells),
types AS (
  SELECT column_name, count(*) FILTER (WHERE NOT blank) AS non_blank,
         count(*) FILTER (WHERE NOT blank AND number IS NOT NULL) AS parsed
  FROM c GROUP BY 1),
v AS (
  SELECT c.column_name, value, count(*) AS count
  FROM c JOIN types t ON t.column_name = c.column_name
  WHERE NOT blank AND NOT (t.parsed > 0.8 * t.non_blank AND t.parsed > 0)
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "C") AS rank FROM v)
SELECT column_name, rank::INTEGER AS rank, value, count FROM r WHERE rank <= 5
