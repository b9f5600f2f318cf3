-- Per plan text (NULL is Unknown): rows, and sum and mean of amount and days to order.
SELECT coalesce(plan, 'Unknown') AS "group", count(*) AS count,
       round(sum(amount), 2) AS amount_sum, round(avg(amount), 2) AS amount_mean,
       round(sum(days_from_signup_to_order), 2) AS days_from_signup_to_order_sum,
       round(avg(days_from_signup_to_order), 2) AS days_from_signup_to_order_mean
FROM billing_orders GROUP BY 1
