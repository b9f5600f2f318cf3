-- Error of predicting each user's March 2026 revenue by their February revenue.
WITH u AS (
  SELECT user_id,
         coalesce(sum(amount) FILTER (WHERE date_trunc('month', ordered_at AT TIME ZONE 'UTC') = TIMESTAMP '2026-03-01'), 0) AS y,
         coalesce(sum(amount) FILTER (WHERE date_trunc('month', ordered_at AT TIME ZONE 'UTC') = TIMESTAMP '2026-02-01'), 0) AS p
  FROM billing_orders
  WHERE date_trunc('month', ordered_at AT TIME ZONE 'UTC') IN (TIMESTAMP '2026-03-01', TIMESTAMP '2026-02-01')
  GROUP BY 1)
SELECT count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       CASE WHEN sum((y - (SELECT avg(y) FROM u)) ^ 2) > 0
            THEN 1 - sum((y - p) * (y - p)) / sum((y - (SELECT avg(y) FROM u)) ^ 2) END AS r2
FROM u
