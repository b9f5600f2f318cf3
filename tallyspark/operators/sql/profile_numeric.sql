-- Summary statistics of the numeric profiled columns.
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
SELECT c.column_name, min(number) AS min, max(number) AS max, round(avg(number), 4) AS mean,
       round(quantile_cont(number, 0.5), 4) AS median,
       round(CASE WHEN count(number) >= 2 THEN stddev_samp(number) ELSE 0 END, 4) AS std_dev,
       round(quantile_cont(number, 0.25), 4) AS q25, round(quantile_cont(number, 0.75), 4) AS q75
FROM c JOIN types t ON t.column_name = c.column_name
WHERE number IS NOT NULL AND t.parsed > 0.8 * t.non_blank AND t.parsed > 0
GROUP BY 1
