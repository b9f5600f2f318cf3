-- Customers by first-order month and order month with total months between them.
WITH o AS (SELECT user_id, date_trunc('month', (ordered_at AT TIME ZONE 'UTC'))::DATE AS order_month FROM billing_orders),
f AS (SELECT user_id, min(order_month) AS cohort_month FROM o GROUP BY 1)
SELECT f.cohort_month, o.order_month,
       ((year(o.order_month) - year(f.cohort_month)) * 12 + month(o.order_month) - month(f.cohort_month))::INTEGER AS months_since,
       count(DISTINCT o.user_id) AS customers
FROM o JOIN f USING (user_id) GROUP BY 1, 2, 3
