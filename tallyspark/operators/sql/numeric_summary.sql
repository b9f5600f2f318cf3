-- Count, sum, mean, median, min and max of each numeric orders column.
WITH cells AS (
  SELECT 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, plan FROM billing_orders
  UNION ALL SELECT 'user_id', CAST(user_id AS VARCHAR), plan FROM billing_orders
  UNION ALL SELECT 'amount', CAST(amount AS VARCHAR), plan FROM billing_orders
  UNION ALL SELECT 'days_from_signup_to_order', CAST(days_from_signup_to_order AS VARCHAR), plan FROM billing_orders),
c AS (
  SELECT column_name, plan,
         CASE WHEN regexp_full_match(value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN CAST(trim(value) AS DOUBLE) END AS number
  FROM cells)
SELECT column_name, count(number) AS count, round(sum(number), 2) AS sum, round(avg(number), 2) AS mean,
       round(quantile_cont(number, 0.5), 2) AS median, round(min(number), 2) AS min, round(max(number), 2) AS max
FROM c WHERE number IS NOT NULL GROUP BY 1
