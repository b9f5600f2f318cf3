-- Transforms of order amount: log1p, clipped square root, square and five right-closed equal-width bins.
WITH b AS (SELECT min(amount) AS lo, max(amount) AS hi FROM billing_orders)
SELECT order_id, amount,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
       CASE WHEN amount IS NOT NULL THEN sqrt(greatest(amount, 0)) END AS amount_sqrt,
       amount * amount AS amount_squared,
       CASE WHEN amount IS NOT NULL THEN
         ((amount > lo + (hi - lo) / 5 * 1)::INTEGER + (amount > lo + (hi - lo) / 5 * 2)::INTEGER
          + (amount > lo + (hi - lo) / 5 * 3)::INTEGER + (amount > lo + (hi - lo) / 5 * 4)::INTEGER) END AS amount_binned
FROM billing_orders, b
