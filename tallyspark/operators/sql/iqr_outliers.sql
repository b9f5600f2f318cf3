-- Values outside the 1.5-IQR fences (from quartiles rounded to 4 places) per numeric column.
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
num AS (
  SELECT c.column_name, c.number FROM c JOIN types t ON t.column_name = c.column_name
  WHERE c.number IS NOT NULL AND t.parsed > 0.8 * t.non_blank AND t.parsed > 0),
q AS (
  SELECT column_name, round(quantile_cont(number, 0.25), 4) AS q25, round(quantile_cont(number, 0.75), 4) AS q75
  FROM num GROUP BY 1),
o AS (
  SELECT num.column_name,
         count(*) FILTER (WHERE number < q25 - 1.5 * (q75 - q25) OR number > q75 + 1.5 * (q75 - q25)) AS outlier_count,
         count(*) AS n
  FROM num JOIN q USING (column_name) GROUP BY 1)
SELECT column_name, outlier_count, ((outlier_count * 20000 + n) // (2 * n)) / 100.0 AS outlier_pct FROM o
