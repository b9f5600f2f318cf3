-- Each order's running revenue total per customer and the previous order's amount.
SELECT order_id, user_id, ordered_at, amount,
       sum(amount) OVER (PARTITION BY user_id ORDER BY ordered_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       lag(amount) OVER (PARTITION BY user_id ORDER BY ordered_at, order_id) AS prev_amount
FROM billing_orders
