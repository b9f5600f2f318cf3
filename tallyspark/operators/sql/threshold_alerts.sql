-- Days whose revenue fell below 90% of the 50000 daily target.
WITH d AS (SELECT (ordered_at AT TIME ZONE 'UTC')::DATE AS day, coalesce(sum(amount), 0) AS actual FROM billing_orders GROUP BY 1)
SELECT day, actual, 50000.0::DOUBLE AS target, round((50000.0 - actual) * 100.0 / 50000.0, 1) AS pct_below
FROM d WHERE actual < 45000
