-- Days between a row's date and its arrival, per source.
WITH d AS (
  SELECT 'segment_actions' AS source, CAST(loaded_at AS DATE) - action_date AS delay_days FROM segment_actions
  UNION ALL SELECT 'email_sends', CAST(loaded_at AS DATE) - send_date FROM email_sends
), n AS (SELECT source, delay_days, count(*) AS row_count FROM d GROUP BY ALL)
SELECT source, delay_days, row_count,
       100.0 * row_count / (SELECT sum(row_count) FROM n a WHERE a.source = n.source) AS rows_pct,
       100.0 * (SELECT sum(row_count) FROM n a WHERE a.source = n.source AND a.delay_days <= n.delay_days)
         / (SELECT sum(row_count) FROM n a WHERE a.source = n.source) AS cumulative_pct
FROM n
