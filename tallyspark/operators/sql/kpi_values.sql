-- Actual value of each orders KPI (2 places) with an error when no value is numeric.
WITH p AS (
  SELECT amount, CAST(order_id AS DOUBLE) AS order_id, CAST(user_id AS VARCHAR) AS user_text,
         CAST(days_from_signup_to_order AS DOUBLE) AS days
  FROM billing_orders)
SELECT 'revenue' AS name, 'amount' AS column_name, 'sum' AS aggregation, round(sum(amount), 2) AS actual,
       CASE WHEN count(amount) = 0 THEN 'no numeric values' END AS error FROM p
UNION ALL SELECT 'avg_order', 'amount', 'mean', round(avg(amount), 2), CASE WHEN count(amount) = 0 THEN 'no numeric values' END FROM p
UNION ALL SELECT 'orders', 'order_id', 'count', round(count(order_id), 2), CASE WHEN count(order_id) = 0 THEN 'no numeric values' END FROM p
UNION ALL SELECT 'customers', 'user_id', 'count_distinct', round(count(DISTINCT user_text), 2), NULL FROM p
UNION ALL SELECT 'days_to_order', 'days_from_signup_to_order', 'median', round(quantile_cont(days, 0.5), 2), CASE WHEN count(days) = 0 THEN 'no numeric values' END FROM p
UNION ALL SELECT 'plan_total', 'plan', 'sum', NULL, 'no numeric values'
UNION ALL SELECT 'lowest_amount', 'amount', 'min', round(min(amount), 2), CASE WHEN count(amount) = 0 THEN 'no numeric values' END FROM p
