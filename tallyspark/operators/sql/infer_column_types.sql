-- Numeric or text type of each profiled automation column, from all rows.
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
  FROM c GROUP BY 1)
SELECT column_name, non_blank, parsed,
       CASE WHEN parsed > 0.8 * non_blank AND parsed > 0 THEN 'numeric' ELSE 'text' END AS data_type
FROM types
