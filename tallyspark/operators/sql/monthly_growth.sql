-- Monthly orders, customers and revenue since June 2025 with revenue growth.
WITH m AS (
  SELECT date_trunc('month', (ordered_at AT TIME ZONE 'UTC'))::DATE AS month, count(*) AS total_orders,
         count(DISTINCT user_id) AS unique_customers, coalesce(sum(amount), 0) AS revenue
  FROM billing_orders WHERE ordered_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' GROUP BY 1)
SELECT *, CASE WHEN lag(revenue) OVER (ORDER BY month) <> 0
               THEN round((revenue - lag(revenue) OVER (ORDER BY month)) * 100.0 / lag(revenue) OVER (ORDER BY month), 1) END AS growth_pct
FROM m
