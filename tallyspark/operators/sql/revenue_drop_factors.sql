-- Days below 90% of the mean of the 28 days before, with the three groups that lost most.
WITH sales AS (
  SELECT CAST(ordered_at AS DATE) AS day, CAST(amount AS DECIMAL(18,2)) AS amount, plan, country, industry
  FROM billing_orders LEFT JOIN (SELECT DISTINCT ON (user_id) * FROM monthly_profiles WHERE month = DATE '2026-04-01') USING (user_id)
), days AS (
  SELECT CAST(d AS DATE) AS day FROM range((SELECT min(day) + 28 FROM sales)::TIMESTAMP, (SELECT max(day) + 1 FROM sales)::TIMESTAMP, INTERVAL 1 DAY) t(d)
), totals AS (
  SELECT d.day, coalesce(sum(amount) FILTER (s.day = d.day), 0) AS actual, coalesce(sum(amount) FILTER (s.day < d.day), 0) AS before
  FROM days d LEFT JOIN sales s ON s.day BETWEEN d.day - 28 AND d.day GROUP BY 1
), alerts AS (SELECT * FROM totals WHERE actual * 280 < before * 9),
long AS (
  SELECT day, amount, 'plan' AS dimension, plan AS value FROM sales
  UNION ALL SELECT day, amount, 'country', country FROM sales
  UNION ALL SELECT day, amount, 'industry', industry FROM sales
), lost AS (
  SELECT a.day, dimension, value, coalesce(sum(amount) FILTER (l.day < a.day), 0) - 28 * coalesce(sum(amount) FILTER (l.day = a.day), 0) AS lost
  FROM alerts a JOIN long l ON l.day BETWEEN a.day - 28 AND a.day GROUP BY 1, 2, 3
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY lost DESC, dimension, value NULLS LAST)::INTEGER AS rank,
       actual::DOUBLE AS actual, before::DOUBLE / 28 AS expected, dimension, value, lost::DOUBLE / 28 AS shortfall
FROM lost JOIN alerts USING (day) WHERE lost > 0 QUALIFY rank <= 3
